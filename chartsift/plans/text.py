"""Queries that extract sentences, term instances, contexts and exclusion flags from notes."""

from pyspark.sql import DataFrame, SparkSession

from chartsift.functions.sentences import ABBREVIATION_AWARE
from chartsift.operators import contexts, exclusions, matching
from chartsift.sources.stores import Source
from chartsift.warehouse import DRAFT_TERMS, EXCLUSIONS, TERMS, Warehouse


def note_sentences(spark: SparkSession, source: Source) -> DataFrame:
    """Split notes into sentences with exact offsets, breaking at paragraphs and 200 characters."""
    return matching.split_note_sentences(Warehouse(spark, source)["notes"])


def abbreviation_aware_sentences(spark: SparkSession, source: Source) -> DataFrame:
    """Split notes into sentences without breaking after titles, initials or list numbers."""
    return matching.split_note_sentences(
        Warehouse(spark, source)["notes"], ABBREVIATION_AWARE
    )


def term_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return one instance per span a term rule matches in a sentence, with its normalized term."""
    warehouse = Warehouse(spark, source)
    return matching.term_matches(warehouse["notes"], warehouse.rules(TERMS))


def whole_note_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Match draft rules against whole notes so their guards apply across sentence boundaries."""
    warehouse = Warehouse(spark, source)
    return matching.find_whole_note_instances(
        warehouse["notes"], warehouse.rules(DRAFT_TERMS)
    )


def longest_term_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return instances not nested in a longer match, so a compound term is counted once."""
    warehouse = Warehouse(spark, source)
    return matching.find_longest_matches(warehouse["notes"], warehouse.rules(TERMS))


def instance_contexts(spark: SparkSession, source: Source) -> DataFrame:
    """Build each instance's five-sentence context: plain for exclusions, marked for the model."""
    warehouse = Warehouse(spark, source)
    return contexts.build_instance_contexts(warehouse["notes"], warehouse.rules(TERMS))


def span_marked_contexts(spark: SparkSession, source: Source) -> DataFrame:
    """Build contexts marking only the instance span, to score repeats in a sentence separately."""
    warehouse = Warehouse(spark, source)
    return contexts.build_span_marked_contexts(
        warehouse["notes"], warehouse.rules(TERMS)
    )


def exclusion_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag instances whose context contains an exclusion phrase, such as a facility name."""
    warehouse = Warehouse(spark, source)
    return exclusions.compute_context_flags(
        warehouse["notes"], warehouse.rules(TERMS), warehouse.rules(EXCLUSIONS)
    )


def span_exclusion_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag instances that are part of an exclusion phrase, but not those that are only nearby."""
    warehouse = Warehouse(spark, source)
    return exclusions.compute_span_flags(
        warehouse["notes"], warehouse.rules(TERMS), warehouse.rules(EXCLUSIONS)
    )
