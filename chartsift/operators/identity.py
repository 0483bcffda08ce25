"""Patient identity resolution: IDs that share a chart belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
)

from chartsift.functions.columns import is_one_of
from chartsift.operators.components import find_connected_components
from chartsift.operators.lookups import salted_join
from chartsift.sources.workspace import checkpoint_dataframe

# Placeholder IDs that the warehouse uses for notes from many different patients.
PLACEHOLDER_PATIENT_IDS = ("0000000017",)


def resolve_patient_identities(
    records: DataFrame,
    mentions: DataFrame,
    placeholder_ids: Sequence[str] = PLACEHOLDER_PATIENT_IDS,
) -> DataFrame:
    """Map each patient ID in ``records`` to a group of IDs transitively linked by shared charts.

    Each row includes the group's ID (its minimum patient ID), size and distinct instance count.
    """
    is_valid_patient = isnotnull("patient_id") & ~is_one_of(
        "patient_id", placeholder_ids
    )
    patient_charts = checkpoint_dataframe(
        records.filter(is_valid_patient).select("patient_id", "chart_id").distinct()
    )
    components = find_connected_components(_build_chart_edges(patient_charts)).toDF(
        "patient_id", "group_id"
    )
    members = (
        patient_charts.select("patient_id")
        .distinct()
        .join(components, "patient_id", "left")
        .withColumn("group_id", coalesce("group_id", "patient_id"))
    )
    group_stats = (
        salted_join(
            mentions.select("patient_id", "instance_id"), members, "patient_id", "inner"
        )
        .unionByName(members, allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            count_if(isnull("instance_id")).alias("group_size"),
            count_distinct("instance_id").alias("group_instances"),
        )
    )
    return salted_join(
        members, group_stats, "group_id", "inner", keys_from=components
    ).select("patient_id", "group_id", "group_size", "group_instances")


def _build_chart_edges(patient_charts: DataFrame) -> DataFrame:
    """Link each patient ID on a shared chart to its minimum ID, avoiding all-pairs edges."""
    with_chart_id = patient_charts.filter(isnotnull("chart_id"))
    shared_charts = (
        with_chart_id.groupBy("chart_id")
        .agg(F.min("patient_id").alias("least_id"), count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    edges = salted_join(with_chart_id, shared_charts, "chart_id", "inner")
    return edges.select("patient_id", "least_id")
