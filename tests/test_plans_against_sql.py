"""Compare every query expressible in SQL with DuckDB on typical, edge-case and empty tables."""

import pytest

from chartsift.plans import (
    annotations,
    annotations_sql,
    batch,
    batch_sql,
    cohort,
    cohort_sql,
    lexicon,
    lexicon_sql,
    quality,
    quality_sql,
    review,
    review_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    batch.keyword_search: batch_sql.KEYWORD_HITS,
    batch.build_worklist: batch_sql.WORKLIST,
    batch.ledger_reconciliation: batch_sql.NOTE_STATES,
    batch.consolidate_ledger: batch_sql.MASTER_LEDGER,
    lexicon.keyword_hit_counts: lexicon_sql.PHRASE_HIT_COUNTS,
    lexicon.keyword_near_search: lexicon_sql.PROXIMITY_HITS,
    lexicon.spelling_variants: lexicon_sql.SPELLING_VARIANTS,
    training.training_labels: training_sql.EXAMPLE_LABELS,
    training.training_split: training_sql.EXAMPLE_SPLIT,
    training.model_inputs: training_sql.MODEL_INPUTS,
    quality.classification_report: quality_sql.CLASSIFICATION_REPORT,
    quality.confusion_matrix: quality_sql.CONFUSION_MATRIX,
    quality.term_precision: quality_sql.TERM_PRECISION,
    quality.threshold_sweep: quality_sql.THRESHOLD_SWEEP,
    quality.exclusion_candidates: quality_sql.EXCLUSION_CANDIDATES,
    review.patient_evidence_counts: review_sql.EVIDENCE_COUNTS,
    review.patient_category_pivot: review_sql.CATEGORY_PIVOT,
    review.instance_review_sheet: review_sql.INSTANCE_SHEET,
    review.patient_review_sheet: review_sql.PATIENT_SHEET,
    review.patient_summary_cards: review_sql.SUMMARY_CARDS,
    review.snippet_pages: review_sql.SNIPPET_PAGES,
    review.drill_down: review_sql.PAGED_EVIDENCE,
    review.facet_choices: review_sql.FACET_CHOICES,
    review.facet_probability_bounds: review_sql.PROBABILITY_BOUNDS,
    review.facet_probability_range: review_sql.PROBABILITY_RANGES,
    review.filtered_patients: review_sql.FILTERED_PATIENTS,
    review.review_queue: review_sql.REVIEW_QUEUE,
    review.review_sample: review_sql.STRATIFIED_SAMPLE,
    review.least_sure_instances: review_sql.LEAST_CONFIDENT,
    review.probability_histogram: review_sql.PROBABILITY_HISTOGRAM,
    review.repair_review_table: review_sql.ROW_VALIDATION_RESULTS,
    review.recategorize_mentions: review_sql.RECATEGORIZED_MENTIONS,
    annotations.save_instance_annotations: annotations_sql.SAVE_OUTCOMES,
    annotations.save_patient_annotations: annotations_sql.VALID_PATIENT_SAVES,
    annotations.export_annotations: annotations_sql.PAIRED_ANNOTATIONS,
    annotations.annotator_agreement: annotations_sql.PAIRWISE_AGREEMENT,
    annotations.annotator_consensus: annotations_sql.CONSENSUS,
    cohort.structured_agreement: cohort_sql.FORM_AGREEMENT,
    cohort.newly_identified_patients: cohort_sql.NEWLY_IDENTIFIED,
    cohort.conflicting_evidence: cohort_sql.CONFLICTING_EVIDENCE,
    cohort.birthplace_evidence: cohort_sql.BIRTHPLACE_EVIDENCE,
    cohort.facility_cohort_rollup: cohort_sql.FACILITY_ROLLUP,
    cohort.patient_identity_groups: cohort_sql.IDENTITY_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_tables, query):
    assert_matches_sql(query(spark, any_tables), REFERENCE_SQL[query], any_tables)
