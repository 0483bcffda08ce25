"""Approximate nearest-neighbour search by Euclidean distance using a random-projection forest.

The splits are fitted on a bounded sample, and every vector is assigned to one leaf per tree. Each
query selects leaves from a priority queue shared by all trees, is routed to their subtrees, and is
compared exactly with their vectors. Subtrees with too many vectors or queries are split into tiles.

The number of leaves to probe depends on the data: a few if the vectors are clustered, a large
fraction otherwise. It is therefore calibrated against brute force on a bounded sample of queries.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    dense_rank,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from chartsift.llm.batches import WorkerCached
from chartsift.llm.forest import Forest
from chartsift.llm.vectors import as_matrix, is_valid_embedding
from chartsift.sources.workspace import checkpoint_dataframe

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_BATCH = 128


class SearchBudget(NamedTuple):
    """The number of leaves to probe per query and the recall achieved on the sampled queries."""

    n_leaves: int
    recall: float


class ForestIndex:
    """A nearest-neighbour index over a DataFrame with ``vec_id`` and ``embedding`` columns.

    The splits are fitted on at most ``sample_rows`` vectors, which also limits the leaves per tree;
    beyond ``sample_rows * leaf_rows`` vectors, leaf size grows instead. Each task holds about
    ``tile_rows`` vectors and as many queries at a time.

    For both indexed vectors and queries, rows are dropped if the ID is null or the vector is null,
    zero or has null or non-finite elements. Rows are deduplicated by ID, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        n_trees: int = 8,
        leaf_rows: int = 64,
        sample_rows: int = 32_768,
        tile_rows: int = 16_384,
        seed: int = 0,
    ):
        self._spark = vectors_df.sparkSession
        self._tile_rows = tile_rows
        self._seed = seed
        self._vectors = _deduplicate_by_id(vectors_df)
        n_rows, width = self._vectors.agg(count("*"), F.max(size("embedding"))).first()
        sample = as_matrix(
            self._sample(self._vectors, sample_rows)["embedding"], width or 1
        )
        depth = math.ceil(math.log2(max(min(n_rows / leaf_rows, sample_rows), 2)))
        self.forest = Forest.fit(sample, n_trees, depth, seed)
        self._shared_forest = WorkerCached(self._spark, self.forest)
        self._subtree_depth = max(
            depth - math.ceil(math.log2(max(n_rows / tile_rows, 1))), 0
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        measured_queries: int = 200,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id, rank, vec_id, score`` rows.

        The score is the exact distance in double precision, with ties broken by the smaller ID. The
        query's own ID is excluded. Each query gets ``k`` rows, or all available rows if fewer exist.
        """
        queries = self._checked(queries)
        n_leaves = self._measure(queries, k, recall, measured_queries).n_leaves
        indexed_df = (
            self._filed(self._vectors)
            .withColumn("leaf", explode("leaves"))
            .drop("leaves")
        )
        leaf_sizes = np.zeros(self.forest.thresholds.size, np.int64)
        leaf_counts = indexed_df.groupBy("leaf").count().toArrow()
        leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        route = partial(
            _route_queries,
            self._shared_forest,
            leaf_sizes,
            self._subtree_depth,
            n_leaves,
            k + 1,
        )
        schema = f"{queries.schema.toDDL()}, subtree bigint, leaves array<bigint>"
        probes_df = checkpoint_dataframe(queries.mapInArrow(route, schema))
        width = self.forest.width

        def rerank(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return _rerank_leaves(query_table, vector_table, width, k)

        return _select_top_k(
            self._tiles(probes_df, indexed_df, leaf_sizes).applyInArrow(
                rerank, _MATCH_SCHEMA
            ),
            k,
        )

    def effort(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        measured_queries: int = 200,
    ) -> SearchBudget:
        """Find the fewest leaves per query that reach ``recall`` against brute force on a sample."""
        return self._measure(self._checked(queries), k, recall, measured_queries)

    def _checked(self, queries: DataFrame) -> DataFrame:
        queries = _deduplicate_by_id(queries)
        if self._vectors.isEmpty():
            return queries.limit(0)
        if not queries.filter(size("embedding") > self.forest.width).isEmpty():
            raise ValueError("a query has more components than any vector of the index")
        return queries

    def _sample(self, vectors_df: DataFrame, n_rows: int) -> pa.Table:
        sort_key = xxhash64(lit(self._seed), "vec_id")
        sampled_ids_df = (
            vectors_df.select("vec_id").orderBy(sort_key, "vec_id").limit(n_rows)
        )
        return vectors_df.join(
            broadcast(sampled_ids_df), "vec_id", "left_semi"
        ).toArrow()

    def _filed(self, vectors_df: DataFrame) -> DataFrame:
        """Add a ``leaves`` column with each vector's leaf ID in each tree."""
        shared = self._shared_forest

        @arrow_udf("array<bigint>")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            leaf_ids = shared.get().leaves(as_matrix(embeddings, shared.get().width))
            return pa.ListArray.from_arrays(
                range(0, leaf_ids.size + 1, leaf_ids.shape[1]), leaf_ids.ravel()
            )

        return vectors_df.withColumn(
            "leaves", assign_leaves.asNondeterministic()("embedding")
        )

    def _measure(
        self, queries: DataFrame, k: int, recall: float, n_queries: int
    ) -> SearchBudget:
        sample = self._sample(queries, n_queries)
        width = self.forest.width
        ground_truth_df = _select_top_k(
            self._vectors.mapInArrow(
                partial(_brute_force_search, sample, width, k), _MATCH_SCHEMA
            ),
            k,
        )
        neighbour_leaves = defaultdict(list)
        neighbours_df = self._filed(
            self._vectors.join(broadcast(ground_truth_df), "vec_id")
        )
        for row in neighbours_df.select("query_id", "leaves").collect():
            neighbour_leaves[row.query_id].append(row.leaves)
        probe_counts = []
        for query_id, query in zip(
            sample["vec_id"].to_pylist(), as_matrix(sample["embedding"], width)
        ):
            probe_counts += _count_leaves_until_found(
                self.forest.search(query), neighbour_leaves[query_id]
            )
        if not probe_counts:
            return SearchBudget(1, 1.0)
        n_leaves = int(np.quantile(probe_counts, recall, method="inverted_cdf"))
        return SearchBudget(
            n_leaves, float(np.mean(np.array(probe_counts) <= n_leaves))
        )

    def _tiles(
        self, probes_df: DataFrame, indexed_df: DataFrame, leaf_sizes: np.ndarray
    ):
        """Cogroup every query shard with every vector shard of the same subtree."""
        vector_counts = leaf_sizes.reshape(-1, 1 << self._subtree_depth).sum(axis=1)
        query_counts = np.zeros_like(vector_counts)
        for subtree, n in probes_df.groupBy("subtree").count().collect():
            query_counts[subtree] = n

        def assign_shards(sizes: np.ndarray) -> tuple[Column, Column]:
            shard_counts = np.maximum(np.rint(sizes / self._tile_rows), 1).astype(
                np.int64
            )
            n_shards = lit(shard_counts)[col("subtree").cast("int")]
            return pmod(xxhash64("vec_id"), n_shards), explode(
                sequence(lit(0), n_shards - 1)
            )

        (query_shard, all_query_shards), (vector_shard, all_vector_shards) = (
            assign_shards(query_counts),
            assign_shards(vector_counts),
        )
        indexed_df = indexed_df.withColumn(
            "subtree", shiftright("leaf", self._subtree_depth)
        )
        probes_df = probes_df.withColumn("row", query_shard).withColumn(
            "column", all_vector_shards
        )
        indexed_df = indexed_df.withColumn("row", all_query_shards).withColumn(
            "column", vector_shard
        )
        tile_keys = "subtree", "row", "column"
        return probes_df.groupBy(*tile_keys).cogroup(indexed_df.groupBy(*tile_keys))


def _deduplicate_by_id(vectors_df: DataFrame) -> DataFrame:
    valid_df = vectors_df.filter(isnotnull("vec_id") & is_valid_embedding("embedding"))
    by_id = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return checkpoint_dataframe(by_id.agg(F.min("embedding").alias("embedding")))


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct matches per query. Duplicates from several trees share a rank."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k).distinct()


def _count_leaves_until_found(
    probe_order: Iterator[int], neighbour_leaves: list[list[int]]
) -> list[int]:
    """Return the number of leaf probes needed to find each neighbour, given its leaf IDs."""
    target_leaves = set().union(*neighbour_leaves)
    leaf_ranks = {}
    for n_probed, leaf in enumerate(probe_order if neighbour_leaves else (), start=1):
        if leaf in target_leaves:
            leaf_ranks[leaf] = n_probed
            if all(
                not leaf_ranks.keys().isdisjoint(leaves) for leaves in neighbour_leaves
            ):
                break
    return [
        min(leaf_ranks[leaf] for leaf in leaves if leaf in leaf_ranks)
        for leaves in neighbour_leaves
    ]


def _route_queries(
    shared: WorkerCached,
    leaf_sizes: np.ndarray,
    subtree_depth: int,
    n_leaves: int,
    min_vectors: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and subtree, listing the leaves to probe in that subtree.

    The search continues past ``n_leaves`` until ``min_vectors`` distinct candidates are guaranteed.
    """
    for batch in batches:
        forest, sizes = shared.get(), leaf_sizes.tolist()
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            chunk = batch.slice(start, _QUERIES_PER_BATCH)
            rows = []
            subtrees = []
            leaves = []
            for row, query in enumerate(as_matrix(chunk["embedding"], forest.width)):
                probe_order = forest.search(query)
                selected_leaves = list(islice(probe_order, n_leaves))
                shortfall = min_vectors * len(forest.directions) - sum(
                    sizes[leaf] for leaf in selected_leaves
                )
                while shortfall > 0 and (leaf := next(probe_order, None)) is not None:
                    selected_leaves.append(leaf)
                    shortfall -= sizes[leaf]
                by_subtree = defaultdict(list)
                for leaf in filter(sizes.__getitem__, selected_leaves):
                    by_subtree[leaf >> subtree_depth].append(leaf)
                rows += [row] * len(by_subtree)
                subtrees += by_subtree
                leaves += by_subtree.values()
            yield chunk.take(rows).append_column("subtree", subtrees).append_column(
                "leaves", leaves
            )


def _rerank_leaves(
    query_table: pa.Table, vector_table: pa.Table, width: int, k: int
) -> pa.Table:
    vector_table = vector_table.sort_by("leaf")
    leaves, starts = np.unique(vector_table["leaf"].to_numpy(), return_index=True)
    rows_by_leaf = dict(
        zip(leaves.tolist(), np.split(np.arange(len(vector_table)), starts[1:]))
    )
    candidates = (
        np.concatenate(
            [
                rows_by_leaf.get(leaf, starts[:0])
                for leaf in probed_leaves.values.to_numpy()
            ]
        )
        for probed_leaves in query_table["leaves"]
    )
    return _find_exact_nearest(query_table, vector_table, candidates, width, k)


def _brute_force_search(
    queries: pa.Table, width: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search exhaustively, pruning with a matrix product while allowing for its rounding error."""
    query_vectors = as_matrix(queries["embedding"], width)
    for batch in batches:
        vectors = as_matrix(batch["embedding"], width)
        sq_norm_sums = (query_vectors**2).sum(axis=1)[:, None] + (vectors**2).sum(
            axis=1
        )
        sq_distances = sq_norm_sums - 2 * query_vectors @ vectors.T
        tolerance = 1e-9 * sq_norm_sums
        kth = min(k, len(vectors) - 1)
        cutoff = np.partition(sq_distances + tolerance, kth, axis=1)[:, [kth]]
        candidates = map(np.flatnonzero, sq_distances - tolerance <= cutoff)
        yield from _find_exact_nearest(
            queries, batch, candidates, width, k
        ).to_batches()


def _find_exact_nearest(
    query_table: pa.Table,
    vector_table: pa.Table | pa.RecordBatch,
    candidates: Iterable[np.ndarray],
    width: int,
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest candidates, given as row indices into ``vector_table``."""
    ids = vector_table["vec_id"].to_numpy()
    vectors = as_matrix(vector_table["embedding"], width)
    queries = zip(
        query_table["vec_id"].to_numpy(),
        as_matrix(query_table["embedding"], width),
        candidates,
    )
    query_ids = []
    neighbour_ids = [ids[:0]]
    scores = [np.zeros(0)]
    for query_id, query, rows in queries:
        rows = rows[ids[rows] != query_id]
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        top_k = np.lexsort((ids[rows], distances))[:k]
        query_ids += repeat(query_id, len(top_k))
        neighbour_ids.append(ids[rows[top_k]])
        scores.append(distances[top_k])
    columns = (
        np.array(query_ids, np.int64),
        np.concatenate(neighbour_ids),
        np.concatenate(scores),
    )
    return pa.table(columns, ["query_id", "vec_id", "score"])
