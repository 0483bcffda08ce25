"""Deduplication and top-N selection that reduce hot groups before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

SortOrder = Sequence[Column | str]


def first_per_key(rows: DataFrame, key: str, order_by: SortOrder) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` ascending with nulls first."""
    return _deduplicate_by_key(rows, key, min_by, order_by, {})


def last_per_key(
    rows: DataFrame, key: str, order_by: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the last row per key; ``aggregates`` replace columns of the same name."""
    return _deduplicate_by_key(rows, key, max_by, order_by, aggregates)


def top_n_per_group(
    rows: DataFrame, group_col: str, order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank.

    Spark limits each group to ``n`` rows per task before the shuffle, provided ``n`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def _deduplicate_by_key(
    rows: DataFrame,
    key: str,
    agg_func: Callable[[Column, Column], Column],
    order_by: SortOrder,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (key, *aggregates)]
    selected_row = agg_func(struct(value_cols), struct(*order_by)).alias("chosen")
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        rows.groupBy(key)
        .agg(selected_row, *agg_exprs)
        .select(key, "chosen.*", *aggregates)
    )
