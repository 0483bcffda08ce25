"""Size and skew checks for plans that assume a table is small or evenly distributed."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct, to_json

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20
# Up to this size, processing a group in a single task is faster than splitting it.
MIN_HOT_ROWS = 50_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the row count and estimated size are within the broadcast limits."""
    row_bytes = octet_length(to_json(struct("*")))
    n_rows, n_bytes = rows.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def find_hot_groups(rows: DataFrame, *key: Column | str) -> tuple[list[Row], float]:
    """Return the skewed groups and the row count threshold they exceed.

    The threshold is the average shuffle partition size, but at least ``MIN_HOT_ROWS``, so there are
    fewer skewed groups than partitions. Each returned row holds the key followed by ``group_size``.
    """
    n_rows = rows.count()
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(n_rows / n_partitions, MIN_HOT_ROWS)
    if n_rows <= skew_threshold:
        return [], skew_threshold
    group_sizes = rows.groupBy(*key).agg(count("*").alias("group_size"))
    return (
        group_sizes.filter(col("group_size") > skew_threshold).collect(),
        skew_threshold,
    )
