"""Tests for nearest-neighbour search and embedding deduplication against brute-force references."""

import numpy as np
import pytest

from chartsift.llm.embedding_dedup import LshSearchConfig, find_near_duplicate_vectors
from chartsift.llm.forest import Forest
from chartsift.llm.neighbours import ForestIndex
from tests.llm.corpus import (
    INVALID_VECTORS,
    create_embeddings_df,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_clustered_vectors(
    n_rows: int, n_clusters: int, cluster_std: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((n_clusters, 24))[
        rng.integers(n_clusters, size=n_rows)
    ]
    return (
        (centres + cluster_std * rng.standard_normal(centres.shape))
        .astype("f4")
        .astype(float)
    )


def check_order_and_compute_recall(results, vectors: np.ndarray, query_ids) -> float:
    """Assert that each query's neighbours are ranked by exact distance and return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        exact_ranking = [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ]
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        neighbour_ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert neighbour_ids == sorted(neighbour_ids, key=exact_ranking.index)
        assert [row.score for row in neighbours] == pytest.approx(
            distances[neighbour_ids], abs=1e-12
        )
        hits += len(set(neighbour_ids) & set(exact_ranking[:10]))
    return hits / (10 * len(query_ids))


def reference_duplicate_groups(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = brute_force_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, components[i], components[i] == i)
        for i in components
    ]


def test_forest_search_visits_query_leaves_first_and_each_leaf_once():
    vectors = make_clustered_vectors(500, 500, 0)
    forest = Forest.fit(vectors, n_trees=7, depth=5, seed=1)
    leaf_order = list(forest.search(vectors[0] + 0.01))
    assert leaf_order[:7] == forest.leaves(vectors[:1] + 0.01)[0].tolist()
    assert sorted(leaf_order) == list(range(7 * 32))


@pytest.mark.parametrize("n_clusters, most_leaves", [(60, 30), (3000, 400)])
def test_recall_holds_beyond_calibration_queries(spark, n_clusters, most_leaves):
    vectors = make_clustered_vectors(3000, n_clusters, 0.3)
    embeddings_df = create_embeddings_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    index = ForestIndex(embeddings_df, leaf_rows=32, sample_rows=1000, tile_rows=500)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours = index.nearest(queries_df, 10, measured_queries=50).collect()
    assert (
        check_order_and_compute_recall(neighbours, vectors, range(0, 3000, 20)) >= 0.92
    )
    assert index.effort(queries_df, 10).n_leaves <= most_leaves


def test_heavily_duplicated_vector_is_tiled_and_ties_break_by_lowest_id(
    spark, as_if_large
):
    vectors = make_clustered_vectors(600, 20, 0.3)
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    neighbours_df = ForestIndex(embeddings_df, tile_rows=50).nearest(
        embeddings_df.filter("vec_id % 6 = 0"), 10
    )
    assert (
        check_order_and_compute_recall(
            neighbours_df.collect(), vectors, range(0, 600, 6)
        )
        == 1
    )


def test_nearest_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [3.0], 1),
        (0, [3.0], 1),
        (1, [3.0, 4.0], None),
        (2, [3.0, -4.0], 1),
    ]
    invalid_rows = [(10 + i, vector, 1) for i, vector in enumerate(INVALID_VECTORS)]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, [*valid_rows, *invalid_rows, (None, [1.0], 1)])
    )
    neighbours_df = ForestIndex(embeddings_df).nearest(
        embeddings_df.filter("vec_id != 1"), 10
    )
    assert_same_rows(
        neighbours_df, [(0, 1, 1, 4.0), (0, 2, 2, 4.0), (2, 1, 0, 4.0), (2, 2, 1, 8.0)]
    )
    assert (
        ForestIndex(create_embeddings_df(spark, []))
        .nearest(embeddings_df, 10)
        .collect()
        == []
    )


@pytest.mark.parametrize("layout", [{}, {"dealing_cost": 1, "block_rows": 100}])
def test_groups_match_brute_force_regardless_of_partitioning(
    spark, as_if_large, layout
):
    vectors = np.vstack(
        [make_clustered_vectors(500, 60, 0.3), make_clustered_vectors(300, 1, 0.25)]
    )
    vectors[:100] = vectors[-1]
    labels = np.arange(len(vectors)) % 7 // 6
    config = LshSearchConfig(0.93, recall=1 - 1e-7, **layout)
    assert (config.dealings(600) != (1, 0)) == bool(layout)
    embeddings_df = create_embeddings_df(
        spark, list(zip(range(800), vectors.tolist(), labels.tolist()))
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, config),
        reference_duplicate_groups(vectors, labels, 0.93),
    )


def test_collision_filter_accepts_threshold_pairs_and_rejects_orthogonal_pairs():
    config = LshSearchConfig(0.93, recall=0.98)
    rng = np.random.default_rng(0)
    anchors, orthogonal = np.linalg.qr(rng.standard_normal((5000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    similar = 0.93 * anchors + np.sqrt(1 - 0.93**2) * orthogonal

    def compute_pass_rate(candidates: np.ndarray) -> float:
        projected_distances = np.abs(
            (anchors - candidates) @ config.lines(0, config.n_lines, 64).T
        )
        return np.mean(
            (projected_distances <= config.half_window).sum(axis=1)
            >= config.min_collisions
        )

    assert (
        0.98 <= compute_pass_rate(similar) < 1 and compute_pass_rate(orthogonal) < 0.001
    )


def test_duplicate_grouping_handles_edge_case_rows(spark):
    duplicates = [
        (5, [1.0], 1),
        (5, [1.0], 1),
        (5, None, 1),
        (6, [2.0, 0.0], 1),
        (7, [1.0], 1),
    ]
    singletons = [(1, [1.0], None), (2, [1.0], None), (3, [1.0], 2), (4, [-1.0], 1)]
    singletons += [(10 + i, vector, 1) for i, vector in enumerate(INVALID_VECTORS * 2)]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, [*duplicates, *singletons, (None, [1.0], 1)])
    )
    expected = [(vec_id, 2, 5, vec_id == 5) for vec_id in (5, 6, 7)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, LshSearchConfig(0.93)), expected
    )
    assert (
        find_near_duplicate_vectors(
            create_embeddings_df(spark, []), LshSearchConfig(0.93)
        ).collect()
        == []
    )
