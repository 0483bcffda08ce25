"""Ratios, inter-rater agreement and date bucketing shared by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    hll_sketch_agg,
    isnotnull,
    lit,
    nanvl,
    trunc,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

_SECONDS_PER_DAY = 86_400
# 2 ** 14 buckets give an 8 KB sketch with a standard error below 1%.
_SKETCH_BITS = 14


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return zeroifnull(try_divide(numerator, denominator))


def count_product(left: Column, right: Column) -> Column:
    """Multiply two counts exactly, using decimals to avoid 64-bit integer overflow."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def cohens_kappa(
    n_cases: Column, n_agreed: Column, marginal_product_sum: Column
) -> Column:
    """Compute Cohen's kappa, or null if it is undefined.

    ``marginal_product_sum`` is the product of the raters' counts per class, summed over classes.
    """
    numerator = count_product(n_cases, n_agreed) - marginal_product_sum
    denominator = count_product(n_cases, n_cases) - marginal_product_sum
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return nanvl(value, lit(None))


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch of their distinct count.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _SKETCH_BITS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
