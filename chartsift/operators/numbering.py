"""Consecutive row numbering without moving a whole table or hot group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from chartsift.functions.columns import complex_literal
from chartsift.operators.sizing import find_hot_groups
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import LONG, build_schema
from chartsift.sources.workspace import checkpoint_dataframe

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def number_rows(rows: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based ``rn`` (ascending ``order_by``, nulls first) and their count.

    Rows are range-partitioned, sorted and checkpointed to freeze the sampled range boundaries.
    Only the partition sizes are collected, to compute each partition's starting offset.
    """
    local_rn = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK) + 1
    partitioned = checkpoint_dataframe(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"range_no": spark_partition_id(), "rn": local_rn})
    )
    sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    global_rn = col("rn") + get(complex_literal(offsets, "array<bigint>"), "range_no")
    return partitioned.withColumn("rn", global_rn).drop("range_no"), sum(sizes.values())


def number_within_groups(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> list[DataFrame]:
    """Add a 1-based ``rn`` within each group, and ``group_size``. Group columns must be non-null.

    Regular groups use a window function; hot groups use range partitioning. The two parts are
    returned separately so that downstream aggregations can reuse the window's shuffle.
    """
    group_window = Window.partitionBy(*group_cols)
    window_cols = {
        "rn": row_number().over(group_window.orderBy(*order_by)).cast("bigint"),
        "group_size": count("*").over(group_window),
    }
    hot_groups = _compute_hot_group_offsets(rows, group_cols)
    if hot_groups is None:
        return [rows.withColumns(window_cols)]
    # Give exact duplicates unique IDs so they can be split across range partitions. Sorting first
    # keeps the IDs deterministic across task retries.
    hot_rows = (
        rows.join(hot_groups, list(group_cols))
        .sortWithinPartitions(*rows.columns)
        .withColumn("copy_id", monotonically_increasing_id())
    )
    numbered, _ = number_rows(hot_rows, ["rows_before", *order_by, "copy_id"])
    parts = (
        rows.join(hot_groups, list(group_cols), "left_anti").withColumns(window_cols),
        numbered.withColumn("rn", col("rn") - col("rows_before")),
    )
    return [part.select(*rows.columns, *window_cols) for part in parts]


def _compute_hot_group_offsets(
    rows: DataFrame, group_cols: Sequence[str]
) -> DataFrame | None:
    """Return the few hot groups, if any, with their ``group_size`` and ``rows_before`` offset."""
    hot_groups, _ = find_hot_groups(rows, *group_cols)
    if not hot_groups:
        return None
    offsets = accumulate((group.group_size for group in hot_groups), initial=0)
    offset_rows = [(*group, offset) for group, offset in zip(hot_groups, offsets)]
    schema = build_schema(
        rows.select(*group_cols).schema, group_size=LONG, rows_before=LONG
    )
    return broadcast(create_local_dataframe(rows.sparkSession, offset_rows, schema))
