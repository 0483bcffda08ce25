"""Validation checks and reports for maintaining the keywords, rules and term map."""

from pyspark.sql import DataFrame, SparkSession

from chartsift.operators import keywords, lexicon_reports, spelling
from chartsift.operators.rules import validate_rules
from chartsift.operators.suggestions import suggest_terms
from chartsift.sources.stores import Source
from chartsift.warehouse import DRAFT_TERMS, EXCLUSIONS, TERMS, Warehouse


def rule_file_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each line of the rule files to catch errors before a long run."""
    return validate_rules(Warehouse(spark, source)["rule_lines"])


def keyword_hit_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and exclusive hits per keyword phrase to help prune or extend the list."""
    warehouse = Warehouse(spark, source)
    return keywords.count_phrase_hits(warehouse["notes"], warehouse.phrases())


def keyword_near_search(spark: SparkSession, source: Source) -> DataFrame:
    """Find notes where all words of a keyword phrase occur within five words of each other."""
    warehouse = Warehouse(spark, source)
    return keywords.find_proximity_hits(warehouse["notes"], warehouse.phrases())


def rule_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each term rule's yield to identify redundant rules and rules that never match."""
    warehouse = Warehouse(spark, source)
    return lexicon_reports.compute_rule_yield(
        warehouse["notes"], warehouse.rules(TERMS)
    )


def unmapped_terms(spark: SparkSession, source: Source) -> DataFrame:
    """List uncategorized matched terms and their coverage to help complete the term map."""
    warehouse = Warehouse(spark, source)
    return lexicon_reports.find_unmapped_terms(
        warehouse["notes"], warehouse.rules(TERMS), warehouse.term_map()
    )


def keyword_recall_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per term, the notes and patients that rules match but keyword search misses."""
    warehouse = Warehouse(spark, source)
    return lexicon_reports.find_recall_gaps(
        warehouse["notes"], warehouse.rules(TERMS), warehouse.phrases()
    )


def exclusion_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report the terms each exclusion type flags and how many flags are due only to proximity."""
    warehouse = Warehouse(spark, source)
    term_rules = warehouse.rules(TERMS)
    exclusion_rules = warehouse.rules(EXCLUSIONS)
    return lexicon_reports.compute_exclusion_impact(
        warehouse["notes"], term_rules, exclusion_rules
    )


def lexicon_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """List the instances that the draft rules would add, remove or relabel."""
    warehouse = Warehouse(spark, source)
    return lexicon_reports.compute_rule_change_impact(
        warehouse["notes"], warehouse.rules(TERMS), warehouse.rules(DRAFT_TERMS)
    )


def approx_matched_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute fast, approximate distinct counts of notes and patients per term."""
    warehouse = Warehouse(spark, source)
    return lexicon_reports.estimate_term_coverage(
        warehouse["notes"], warehouse.rules(TERMS)
    )


def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find spelling variants of known terms in notes as candidates for new keywords and rules."""
    warehouse = Warehouse(spark, source)
    return spelling.find_spelling_variants(
        warehouse["notes"], warehouse["term_categories"]
    )


def suggest_lexicon_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest new words used in similar contexts to known terms, each with a proposed category."""
    warehouse = Warehouse(spark, source)
    return suggest_terms(
        warehouse["notes"], warehouse.rules(TERMS), warehouse.term_map()
    )
