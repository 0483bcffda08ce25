"""Populate and validate the ``mentions`` review table and keep it in sync with the term map."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    isnull,
    lit,
    regexp_extract,
    sort_array,
    when,
)

from chartsift.functions.markers import CLOSE, OPEN, has_marker_pair
from chartsift.operators.categories import TermMap
from chartsift.operators.codes import CodeLists
from chartsift.operators.lookups import LookupTable, salted_join
from chartsift.sources.schemas import MENTIONS, enforce_schema

VALID = "ok"


def to_mentions(scored: DataFrame, term_map: TermMap) -> DataFrame:
    """Convert stored output, which already includes patient IDs, to deduplicated review rows.

    Output from the scoring stream has no categories yet, so they are looked up in the term map.
    """
    categorized = (
        scored if "category1" in scored.columns else term_map.categorize(scored)
    )
    return enforce_schema(
        categorized.withColumnRenamed("marker_context", "snippet"), MENTIONS
    ).distinct()


def with_note_id(instances: DataFrame) -> DataFrame:
    """Set ``note_id`` to the number before the first underscore of ``instance_id``, if any."""
    note_id = regexp_extract("instance_id", "^(0|-?[1-9][0-9]*)_", 1).try_cast("bigint")
    return instances.withColumn("note_id", note_id)


def has_common_instances(existing: DataFrame, incoming: DataFrame) -> bool:
    incoming_ids = LookupTable(incoming.select("instance_id").distinct(), "instance_id")
    return not incoming_ids.join(existing.select("instance_id"), "left_semi").isEmpty()


def drop_superseded_instances(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing rows whose instance is not in ``incoming``, preserving duplicates."""
    return salted_join(
        existing, incoming.select("instance_id").distinct(), "instance_id", "left_anti"
    )


def validate_mentions(
    mentions: DataFrame, patients: DataFrame, codes: CodeLists
) -> DataFrame:
    """Deduplicate rows, adding ``n_copies`` and a ``verdict``: ``ok`` or the first failed check."""
    deduplicated = mentions.groupBy(mentions.columns).agg(count("*").alias("n_copies"))
    known_patients = patients.select(
        "patient_id", lit(True).alias("is_known")
    ).distinct()
    has_legacy_markers = has_marker_pair("snippet", OPEN.lower(), CLOSE.lower())
    verdict = (
        when(isnull("is_known"), "no_patient")
        .when(~codes.is_listed("class", "prediction"), "bad_prediction")
        .when(
            isnull("probability") | ~col("probability").between(0, 1), "bad_probability"
        )
        .when(~(has_marker_pair("snippet") | has_legacy_markers), "no_marker")
        .otherwise(VALID)
    )
    joined = salted_join(
        deduplicated, known_patients, "patient_id", "left", keys_from=mentions
    )
    return joined.select(*deduplicated.columns, verdict.alias("verdict"))


def recategorize(mentions: DataFrame, term_map: TermMap) -> DataFrame:
    """Reassign categories from the term map, setting ``changed`` where the category set differs."""
    group_columns = [name for name in mentions.columns if name != "category1"]
    groups = mentions.groupBy(group_columns).agg(
        sort_array(collect_set("category1")).alias("old")
    )
    return (
        term_map.with_category_set(groups, "new")
        .withColumn("changed", col("old") != coalesce("new", array()))
        .withColumn("category1", explode_outer("new"))
        .select(*mentions.columns, "changed")
    )
