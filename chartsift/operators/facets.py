"""Faceted filtering and available filter values for the review screens."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    negative,
    struct,
)

from chartsift.functions.columns import is_one_of
from chartsift.functions.measures import nan_to_null

FACETS = ("norm_term", "category1", "prediction")


@dataclass(frozen=True)
class FacetFilter:
    """Selected values for each facet, and an inclusive probability range.

    An unset or empty filter matches every row. Nulls never match an active filter.
    """

    norm_term: Sequence[str] = ()
    category1: Sequence[str] = ()
    prediction: Sequence[str] = ()
    probability: tuple[float, float] | None = None

    def __post_init__(self):
        if any(isinstance(getattr(self, facet), str) for facet in FACETS):
            raise TypeError("a facet takes a list of values, not one string")

    def checks(self) -> dict[str, Column]:
        """Return the predicate for each active filter, keyed by column name."""
        selections = {facet: getattr(self, facet) for facet in FACETS}
        predicates = {
            facet: is_one_of(facet, values)
            for facet, values in selections.items()
            if values
        }
        if self.probability:
            predicates["probability"] = col("probability").between(*self.probability)
        return predicates

    def passes(self) -> Column:
        """Return a predicate that requires every filter to match; null counts as no match."""
        return _combine_filters_except(self.checks(), None)

    def apply(self, mentions: DataFrame, ignoring: str | None = None) -> DataFrame:
        """Apply every filter except the one on the column named by ``ignoring``."""
        return mentions.filter(_combine_filters_except(self.checks(), ignoring))


# Default filter for the review screens: all rows with a valid probability.
SCORED_FILTER = FacetFilter(probability=(0.0, 1.0))


def facet_choices(mentions: DataFrame, filters: FacetFilter) -> DataFrame:
    """Count rows per facet value in one scan, applying every filter except the facet's own."""
    predicates = filters.checks()
    other_filters = {
        facet: _combine_filters_except(predicates, facet) for facet in FACETS
    }
    facet_structs = (
        struct(
            lit(facet).alias("facet"),
            col(facet).alias("facet_value"),
            predicates.get(facet, lit(False)).alias("is_selected"),
            other_filters[facet].alias("is_offered"),
        )
        for facet in FACETS
    )
    return (
        mentions.filter(reduce(operator.or_, other_filters.values()))
        .select(inline(array(*facet_structs)))
        .filter("is_offered")
        .groupBy("facet", "facet_value")
        .agg(count("*").alias("n_rows"), bool_or("is_selected").alias("is_selected"))
    )


def compute_probability_bounds(mentions: DataFrame, filters: FacetFilter) -> DataFrame:
    """Return one row with the row count and probability range under the facet filters alone."""
    return filters.apply(mentions, ignoring="probability").agg(
        *_count_and_range_aggregates()
    )


def compute_probability_ranges(mentions: DataFrame) -> DataFrame:
    """Compute row counts and probability bounds for each selection of at most one value per facet.

    Null represents an unset facet. The cube runs on pre-aggregated groups rather than raw rows.
    """
    is_unset_or_non_null = (
        (grouping(facet) == 1) | isnotnull(facet) for facet in FACETS
    )
    return (
        mentions.groupBy(*FACETS)
        .agg(*_count_and_range_aggregates())
        .cube(*FACETS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("min_probability").alias("min_probability"),
            F.max("max_probability").alias("max_probability"),
            reduce(operator.and_, is_unset_or_non_null).alias("is_choice"),
        )
        .filter("is_choice")
        .drop("is_choice")
    )


def get_filtered_patients(mentions: DataFrame, filters: FacetFilter) -> DataFrame:
    """Return the patients in the filtered rows, each with their highest-scoring instance."""
    score_desc_nulls_last = struct(isnull("score"), negative("score"), "instance_id")
    return (
        filters.apply(mentions)
        .filter(isnotnull("patient_id"))
        .groupBy("patient_id", "instance_id")
        .agg(F.max(nan_to_null("probability")).alias("score"))
        .groupBy("patient_id")
        .agg(
            count("*").alias("n_instances"),
            F.max("score").alias("best_probability"),
            min_by("instance_id", score_desc_nulls_last).alias("best_instance_id"),
        )
    )


def _combine_filters_except(
    predicates: dict[str, Column], ignored_col: str | None
) -> Column:
    remaining = [
        predicate for name, predicate in predicates.items() if name != ignored_col
    ]
    return reduce(operator.and_, remaining) if remaining else lit(True)


def _count_and_range_aggregates() -> list[Column]:
    score = nan_to_null("probability")
    return [
        count("*").alias("n_rows"),
        F.min(score).alias("min_probability"),
        F.max(score).alias("max_probability"),
    ]
