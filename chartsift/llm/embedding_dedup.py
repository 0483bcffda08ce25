"""Find near-duplicate embeddings by counting collisions on sorted one-dimensional projections.

Following Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015), unit vectors are sorted
along each of several random projections. A vector collides with those in a window centred on it,
and cosine similarity is computed only for pairs that collide on enough projections. Collision counts
are binomial, which gives the count that a pair at the threshold reaches with the target probability.

A window covers a fixed fraction of its group, so collision counting alone would be quadratic in the
number of vectors per label. Each label is therefore hashed into cells (LSH buckets) by the signs of
additional projections, using more bits for larger labels. Hashing is repeated for enough rounds that
a similar pair shares a cell with the target probability. A pair is counted only in the first round
in which it shares a cell. Oversized cells are split into blocks, and each pair of blocks forms a
tile. Exact duplicates are collapsed into one vector, and each tile returns a match count and one
edge per vector rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartsift.llm.vectors import as_matrix, is_valid_embedding
from chartsift.operators.components import find_connected_components
from chartsift.operators.lookups import LookupTable, salted_join
from chartsift.sources.workspace import checkpoint_dataframe

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_DEVIATIONS = 1.5


@dataclass(frozen=True)
class LshSearchConfig:
    """LSH search settings and derived parameters.

    ``recall`` is the minimum probability of finding a pair with cosine similarity exactly at
    ``threshold``; more similar pairs have higher recall. ``dealing_cost`` is the estimated cost of
    one extra hash round per vector, expressed as the number of vectors it could be checked against
    for collisions instead. A tile holds two blocks of about ``block_rows`` rows each.
    """

    threshold: float
    recall: float = 0.9999
    n_lines: int = 32
    dealing_cost: int = 500
    block_rows: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def half_window(self) -> float:
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget."""
        n = self.n_lines
        p = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        cdf = np.cumsum([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)])
        return int(np.searchsorted(cdf, (1 - self.recall) / 2, "right"))

    def dealings(self, n_vectors: int) -> tuple[int, int]:
        """Return the cheapest (rounds, bits per round) within half of the false-negative budget."""
        p_same_sign = 1 - math.acos(self.threshold) / math.pi
        max_miss_rate = (1 - self.recall) / 2
        plans = [(1, 0)]
        for n_bits in range(1, 40):
            plans.append(
                (
                    math.ceil(
                        math.log(max_miss_rate) / math.log1p(-(p_same_sign**n_bits))
                    ),
                    n_bits,
                )
            )
        return min(
            plans,
            key=lambda plan: plan[0] * (n_vectors / 2 ** plan[1] + self.dealing_cost),
        )

    def lines(self, stream_id: int, n_projections: int, width: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (n_projections, width)
        )


def find_near_duplicate_vectors(
    vectors_df: DataFrame, config: LshSearchConfig
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Returns one row per ``vec_id`` with ``n_links``, the number of directly linked vectors;
    ``component_id``, the smallest ID in its connected component; and ``kept``, whether that ID is
    its own. Every link is verified in double precision. Rows with a null label, or a vector that is
    null, zero or has null or non-finite elements, are never linked. Shorter vectors are zero-padded.
    Rows are deduplicated by ID, preferring a valid row and breaking ties by label and a hash. Rows
    with a null ID and any other columns are ignored.
    """
    content_cols = "label", "embedding"
    digest = struct(
        "label", F.size("embedding").alias("width"), xxhash64(*content_cols)
    )
    digest = digest.withField("second_hash", xxhash64(lit(1), *content_cols))
    hashed_df = vectors_df.filter(isnotnull("vec_id")).select(
        col("vec_id").cast("bigint"),
        when(isnotnull("label") & is_valid_embedding("embedding"), digest).alias(
            "digest"
        ),
        "embedding",
    )
    digests_df = checkpoint_dataframe(
        hashed_df.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    )
    groups_df = checkpoint_dataframe(
        digests_df.dropna()
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    distinct_df = hashed_df.select("digest", "embedding").dropDuplicates(["digest"])
    matches_df = checkpoint_dataframe(_search_tiles(groups_df, distinct_df, config))
    match_counts_df = matches_df.groupBy("node").agg(
        F.sum("n_partners").alias("n_partners")
    )
    components_df = find_connected_components(matches_df.select("node", "root"))
    linked_df = groups_df.join(match_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    n_links = zeroifnull(col("copies") - 1) + zeroifnull("n_partners")
    component_id = coalesce("root", "node", "vec_id")
    return salted_join(digests_df, linked_df, "digest", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _search_tiles(
    groups_df: DataFrame, distinct_df: DataFrame, config: LshSearchConfig
) -> DataFrame:
    """Return each linked ``node`` per tile, with its match count and local component ``root``."""
    width = groups_df.agg(F.max("digest.width")).first()[0] or 1

    @arrow_udf("array<bigint>")
    def assign_cells(embeddings: pa.Array, label_sizes: pa.Array) -> pa.Array:
        return _assign_cells(
            as_matrix(embeddings, width), label_sizes.to_numpy(), config
        )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, width, config)

    groups_df = groups_df.withColumn("label", col("digest.label"))
    with_counts_df = salted_join(
        groups_df, groups_df.groupBy("label").count(), "label", "inner"
    )
    with_counts_df = with_counts_df.join(distinct_df, "digest").drop("digest")
    with_cells_df = checkpoint_dataframe(
        with_counts_df.withColumn("cells", assign_cells("embedding", "count")).drop(
            "count"
        )
    )
    exploded_df = with_cells_df.select(
        "*", posexplode("cells").alias("dealing", "signs")
    )
    exploded_df = exploded_df.withColumn(
        "cell", struct("label", "dealing", "signs")
    ).drop("label", "signs")
    n_blocks = ceil(count("*") / config.block_rows).alias("n_blocks")
    oversized_cells_df = checkpoint_dataframe(
        exploded_df.groupBy("cell").agg(n_blocks).filter("n_blocks > 1")
    )
    return (
        LookupTable(oversized_cells_df, "cell")
        .join(exploded_df, "left")
        .fillna({"n_blocks": 1})
        .withColumn("block", pmod(xxhash64("node"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("cell", "low", "high")
        .applyInArrow(link_tile, "node bigint, n_partners bigint, root bigint")
    )


def _assign_cells(
    vectors: np.ndarray, label_sizes: np.ndarray, config: LshSearchConfig
) -> pa.Array:
    """Return each vector's cell for every hash round of its label."""
    cells = [None] * len(vectors)
    for size in np.unique(label_sizes):
        rows = np.flatnonzero(label_sizes == size)
        n_rounds, n_bits = config.dealings(size)
        planes_by_round = (
            config.lines(1 + i, n_bits, vectors.shape[1]) for i in range(n_rounds)
        )
        hash_codes = [
            (vectors[rows] @ planes.T > 0) @ (1 << np.arange(n_bits))
            for planes in planes_by_round
        ]
        for row, row_codes in zip(rows, np.column_stack(hash_codes)):
            cells[row] = row_codes
    return pa.array(cells, pa.list_(pa.int64()))


def _link_tile(tile: pa.Table, width: int, config: LshSearchConfig) -> pa.Table:
    """Match each vector in the ``low`` block against the ``high`` block, which may be the same."""
    tile = tile.sort_by("node")
    hash_round, low, high = (
        tile[name][0].as_py() for name in ("dealing", "low", "high")
    )
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    earlier_cells = np.stack(tile["cells"].to_numpy())[:, :hash_round]
    vectors = as_matrix(tile["embedding"], width)
    norms = np.linalg.norm(vectors, axis=1)
    projections = config.lines(0, config.n_lines, width) @ vectors.T / norms
    match_counts = np.zeros_like(copies)
    roots = np.arange(len(tile))
    query_rows = np.flatnonzero(block == low)
    target_rows = np.flatnonzero(block == high)
    for query, rows in _find_collision_candidates(
        projections, query_rows, target_rows, config
    ):
        rows = rows[rows > query] if low == high else rows
        rows = rows[(earlier_cells[rows] != earlier_cells[query]).all(axis=1)]
        similarities = vectors[rows] @ vectors[query] / (norms[rows] * norms[query])
        if len(rows := rows[similarities >= config.threshold]):
            match_counts[query] += copies[rows].sum()
            match_counts[rows] += copies[query]
            if (roots[rows] != roots[query]).any():
                merged_roots = np.append(roots[rows], roots[query])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    matches = pa.table(
        {"node": nodes, "n_partners": match_counts, "root": nodes[roots]}
    )
    return matches.filter(match_counts > 0)


def _find_collision_candidates(
    projections: np.ndarray,
    query_rows: np.ndarray,
    target_rows: np.ndarray,
    config: LshSearchConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query with the target rows in at least ``min_collisions`` of its windows."""
    order = np.argsort(projections[:, target_rows], axis=1)
    window_offsets = [-config.half_window, config.half_window]
    min_collisions = config.min_collisions
    windows = [
        i * len(indices)
        + np.searchsorted(
            values[target_rows[indices]], values[query_rows, None] + window_offsets
        )
        for i, (values, indices) in enumerate(zip(projections, order))
    ]
    order = order.ravel()
    for query, query_windows in zip(query_rows, np.stack(windows, axis=1)):
        collisions = np.concatenate(
            [order[start:end] for start, end in query_windows.tolist()]
        )
        yield query, target_rows[
            np.bincount(collisions, minlength=len(target_rows)) >= min_collisions
        ]
