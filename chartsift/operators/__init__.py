"""DataFrame-to-DataFrame transformations. They write nothing except checkpoints.

Instance extraction
    ``keywords``, ``ledger``, ``rules``, ``matching``, ``contexts``, ``exclusions`` and
    ``categories``, composed in ``extraction``.
Lexicon maintenance
    ``lexicon_reports``, ``spelling``, ``suggestions``.
Training data and model quality
    ``codes``, ``examples``, ``quality``, ``scores``.
Review
    ``review_table``, ``facets``, ``review_sheets``, ``review_order``, ``annotations``,
    ``agreement``.
Cohorts
    ``evidence``, ``cohorts``, ``identity``.
Scaling and skew handling
    ``sizing``, ``lookups``, ``numbering``, ``picking``, ``components``.
"""
