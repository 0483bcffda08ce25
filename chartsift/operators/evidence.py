"""Cohort metrics computed directly from the notes, each in a single pass over the text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from chartsift.functions.measures import distinct_sketch, utc_month
from chartsift.operators.categories import TermMap
from chartsift.operators.contexts import find_instances_with_context
from chartsift.operators.exclusions import flag_by_context, is_flagged
from chartsift.operators.keywords import Phrase, flag_hits, filter_keyword_hits
from chartsift.operators.matching import select_note_texts
from chartsift.operators.rules import RuleSet


def build_station_funnel(
    notes: DataFrame, phrases: Sequence[Phrase], rules: RuleSet, exclusions: RuleSet
) -> DataFrame:
    """Count the notes left after keyword search, matching and exclusion, per station and month."""
    note_cols = "note_id", "patient_id", "station", "load_month", "is_hit"
    searched_notes = (
        flag_hits(notes, phrases)
        .withColumn("load_month", utc_month("etl_date"))
        .select(*note_cols, when(col("is_hit"), col("note_text")).alias("note_text"))
    )
    instances = find_instances_with_context(searched_notes, rules, keep_unmatched=True)
    is_instance = isnotnull("instance_id")
    unflagged_patient_id = when(col("is_unflagged"), col("patient_id"))
    return (
        flag_by_context(instances, exclusions)
        .groupBy(*note_cols)
        .agg(
            bool_or(is_instance).alias("is_matched"),
            bool_or(is_instance & ~is_flagged()).alias("is_unflagged"),
        )
        .groupBy("station", "load_month")
        .agg(
            count("*").alias("n_notes"),
            count_if("is_hit").alias("n_hits"),
            count_if("is_matched").alias("n_matched"),
            count_if("is_unflagged").alias("n_unflagged"),
            count_distinct(unflagged_patient_id).alias("n_patients"),
        )
    )


def build_evidence_timeline(
    notes: DataFrame, rules: RuleSet, exclusions: RuleSet, term_map: TermMap
) -> DataFrame:
    """Aggregate unflagged instances into counts and first/last dates per patient and category."""
    texts = select_note_texts(
        notes.filter(isnotnull("patient_id")), "patient_id", "station", "etl_date"
    )
    unflagged = flag_by_context(
        find_instances_with_context(texts, rules), exclusions
    ).filter(~is_flagged())
    sort_key = struct(isnull("etl_date"), "etl_date", "note_id")
    return (
        term_map.per_category(unflagged)
        .groupBy("patient_id", "category1", "note_id", "station", "etl_date")
        .count()
        .groupBy("patient_id", "category1")
        .agg(
            F.sum("count").alias("n_instances"),
            count("*").alias("n_notes"),
            count_distinct("station").alias("n_stations"),
            F.min("etl_date").alias("first_seen"),
            F.max("etl_date").alias("last_seen"),
            min_by("note_id", sort_key).alias("first_note_id"),
        )
    )


def summarize_monthly_hits(notes: DataFrame, phrases: Sequence[Phrase]) -> DataFrame:
    """Return the monthly count of hit notes and a bounded-size HLL sketch of their ``patients``."""
    return (
        filter_keyword_hits(
            notes.filter("patient_id IS NOT NULL AND etl_date IS NOT NULL"), phrases
        )
        .select(utc_month("etl_date").alias("load_month"), "note_id", "patient_id")
        .distinct()
        .groupBy("load_month")
        .agg(
            count("*").alias("n_notes"), distinct_sketch("patient_id").alias("patients")
        )
    )


def merge_hit_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per month. They must cover disjoint sets of notes."""
    return summaries.groupBy("load_month").agg(
        F.sum("n_notes").alias("n_notes"), hll_union_agg("patients").alias("patients")
    )


def estimate_cohort_sizes(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct patients. The window has only one row per month."""
    cumulative_sketch = hll_union_agg("patients").over(Window.orderBy("load_month"))
    return summaries.select(
        "load_month",
        "n_notes",
        hll_sketch_estimate("patients").alias("approx_patients"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_patients_to_date"),
    )
