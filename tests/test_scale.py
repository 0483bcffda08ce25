"""Scalability tests for skew handling, size limits and query plan efficiency."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from chartsift.operators import review_order, sizing
from chartsift.operators.agreement import compute_pairwise_agreement
from chartsift.operators.components import find_connected_components
from chartsift.operators.exclusions import compute_span_flags
from chartsift.operators.lookups import LookupTable, salted_join
from chartsift.operators.matching import find_whole_note_instances
from chartsift.operators.numbering import number_rows, number_within_groups
from chartsift.operators.rules import Rule, RuleSet
from chartsift.plans import (
    annotations,
    batch,
    cohort,
    lexicon,
    review,
    review_sql,
    text,
    training,
)
from chartsift.sources.frames import collect_bounded
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_notes_df,
    get_query_plan,
)
from tests.test_plans_against_sql import REFERENCE_SQL


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows are identical."""
    key = when(col("id") < 4000, "hot").otherwise(col("id").cast("string"))
    return (
        spark.range(8000)
        .repartition(64)
        .select(key.alias("key"), lit("x").alias("value"))
    )


@pytest.fixture
def nothing_fits_broadcast(monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)


@pytest.mark.usefixtures("as_if_large", "nothing_fits_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        batch.build_worklist,
        training.training_split,
        review.instance_review_sheet,
        review.review_queue,
        review.snippet_pages,
        review.drill_down,
        lexicon.spelling_variants,
        annotations.annotator_agreement,
        review.recategorize_mentions,
        review.repair_review_table,
        annotations.annotator_consensus,
        annotations.export_annotations,
        cohort.birthplace_evidence,
        cohort.patient_identity_groups,
    ],
    ids=lambda query: query.__name__,
)
def test_large_input_plans_match_reference_sql(spark, awkward, query):
    assert_matches_sql(query(spark, awkward), REFERENCE_SQL[query], awkward)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5000", 3), (None, 4)], ["key", "n"]
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicates_across_partitions(spark, skewed):
    lookup_df = spark.createDataFrame([("hot", 1), ("5000", 3)], ["key", "n"])
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(salted_join(skewed, lookup_df, "key", "left")) < 0.25


@pytest.mark.usefixtures("as_if_large")
def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, monkeypatch):
    lookup_df = spark.createDataFrame([("hot", "wide" * 100)], ["key", "text"])
    assert "Broadcast" in get_query_plan(
        LookupTable(lookup_df, "key").join(skewed, "left")
    )
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_query_plan(
        LookupTable(lookup_df, "key").join(skewed, "left")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rules"):
        collect_bounded(spark.range(4), "rules", limit=3)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_is_distributed_across_partitions(spark):
    numbered_df, n_rows = number_rows(spark.range(5000).repartition(7), ["id"])
    assert n_rows == 5000 and numbered_df.filter("rn != id + 1").isEmpty()
    assert largest_task_share(numbered_df) < 0.25


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_duplicates_are_numbered_across_partitions(skewed):
    regular_df, hot_df = number_within_groups(skewed, ["key"], ["value"])
    assert_same_rows(hot_df, [("hot", "x", rn, 4000) for rn in range(1, 4001)])
    assert regular_df.filter("rn = 1 AND group_size = 1").count() == 4000
    assert largest_task_share(hot_df) < 0.25


@pytest.mark.parametrize("block", [2, 7])
def test_review_queue_matches_sql_across_block_boundaries(
    spark, awkward, monkeypatch, block
):
    monkeypatch.setattr(review_order, "QUEUE_BLOCK", block)
    assert_matches_sql(
        review.review_queue(spark, awkward), review_sql.REVIEW_QUEUE, awkward
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (3000, 3000),
    ]
    expected = [(node, 0) for node in range(1, 400)] + [
        (node, 1000) for node in range(1001, 2001)
    ]
    assert_same_rows(find_connected_components(spark.createDataFrame(edges)), expected)


def test_pairwise_agreement_salts_hot_keys_without_collect_list(spark):
    annotators = [f"{k:03d}" for k in range(300)]
    votes = [("hot", name, int(name) % 2) for name in annotators]
    columns = ["instance_id", "annotator", "vote"]
    agreement_df = compute_pairwise_agreement(spark.createDataFrame(votes, columns))
    expected = [
        (a, b, 1, 1 - (int(a) + int(b)) % 2) for a, b in combinations(annotators, 2)
    ]
    assert_same_rows(agreement_df.drop("kappa"), expected)
    assert "collect_list" not in get_query_plan(
        agreement_df
    ) and "salt" in get_query_plan(agreement_df)


def test_finds_all_matches_in_very_long_note(spark):
    line = "Made-up 🙂 visit at Quov clinic. Born in Quov.\n"
    repeats = 20_000
    notes_df = make_notes_df(spark, line * repeats)
    terms = RuleSet([Rule(1, "Quov", "place")])
    exclusions = RuleSet([Rule(1, "Quov clinic", "site")])
    stats_df = find_whole_note_instances(notes_df, terms).agg(
        count("*"), F.max("sent_num"), F.max("span_end")
    )
    assert_same_rows(
        stats_df, [(2 * repeats, 2 * repeats - 1, len(line) * repeats - 3)]
    )
    flag_counts_df = (
        compute_span_flags(notes_df, terms, exclusions)
        .groupBy("excluded_category")
        .count()
    )
    assert_same_rows(flag_counts_df, [("site", repeats), ("None", repeats)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        text.term_matches,
        text.whole_note_matches,
        text.exclusion_flags,
        text.span_exclusion_flags,
        lexicon.keyword_near_search,
        lexicon.spelling_variants,
        cohort.station_cohort_funnel,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_note_text_shuffles_and_slow_operators(spark, awkward, query):
    plan = get_query_plan(query(spark, awkward))
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert exchanges and not any("note_text" in node for node in exchanges)
    for slow_operator in (
        "BatchEvalPython",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert slow_operator not in plan


def test_exclusion_flags_plan_has_single_arrow_udf_node(spark, awkward):
    assert (
        get_query_plan(text.exclusion_flags(spark, awkward)).count(") ArrowEvalPython")
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(review.filtered_patients(spark, awkward))
    assert "In(category1" in plan and "GreaterThanOrEqual(probability,0.5)" in plan
    assert "snippet" not in plan
    assert "note_text" not in get_query_plan(
        batch.ledger_reconciliation(spark, awkward)
    )


@pytest.mark.parametrize(
    ("query", "key", "n_tables"),
    [
        (review.patient_review_sheet, "patient_id", 4),
        (review.instance_review_sheet, "instance_id", 2),
    ],
)
def test_sheet_lookup_pushes_filter_to_every_scan(
    spark, awkward, settings, query, key, n_tables
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(query(spark, awkward).filter(col(key) == "7"))
    assert plan.count(f"EqualTo({key},7)") == n_tables


@pytest.mark.parametrize("query", [review.review_sample, review.least_sure_instances])
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward, query):
    nodes = get_query_plan(query(spark, awkward)).split("\n\n")
    assert any(") WindowGroupLimit" in node and "Partial" in node for node in nodes)
