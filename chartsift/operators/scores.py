"""Distribution statistics for classifier scores."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    zeroifnull,
)

from chartsift.operators.facets import SCORED_FILTER
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import DOUBLE, INT, build_schema

PERCENTILES = (5, 25, 50, 75, 95)

_BIN_SCHEMA = build_schema(bin_no=INT, lower_edge=DOUBLE, upper_edge=DOUBLE)


def compute_histogram(df: DataFrame, column: str, n_bins: int = 30) -> DataFrame:
    """Count a column's finite values in equal-width bins between their minimum and maximum.

    Bins include their upper edge; the first also includes its lower edge. Empty bins are returned.
    """
    value = col(column).cast("double")
    finite_df = df.filter(F.abs(value) < math.inf)
    low, high = finite_df.agg(F.min(value), F.max(value)).first()
    edges = (
        []
        if low is None
        else [low + i * (high - low) / n_bins for i in range(n_bins)] + [high]
    )
    bins = [(bin_no, *bounds) for bin_no, bounds in enumerate(pairwise(edges), 1)]
    # Compare values against the exact edges that are reported. Dividing by the bin width would
    # assign some boundary values to the adjacent bin.
    bin_cases = [
        when(value <= upper_edge, bin_no) for bin_no, _, upper_edge in bins[:-1]
    ]
    counts = finite_df.groupBy(
        coalesce(*bin_cases, lit(n_bins)).alias("bin_no")
    ).count()
    return (
        create_local_dataframe(df.sparkSession, bins, _BIN_SCHEMA)
        .join(counts, "bin_no", "left")
        .select(*_BIN_SCHEMA.names, zeroifnull("count").alias("n_rows"))
    )


def estimate_probability_quantiles(
    mentions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate score quantiles per category and prediction, with at most 0.1% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("probability", fractions, accuracy=1000)
    quantile_map = map_from_arrays(lit(list(percentiles)), quantiles)
    return (
        SCORED_FILTER.apply(mentions)
        .groupBy("category1", "prediction")
        .agg(count("*").alias("n_rows"), quantile_map.alias("by_point"))
        .select("*", explode("by_point").alias("percent_point", "probability"))
        .select("category1", "prediction", "percent_point", "n_rows", "probability")
    )
