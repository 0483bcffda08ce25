"""Pack documents into training sequences of multiple context lengths.

Follows Yao et al., "Hierarchical Balance Packing" (2025): assign each document to the smallest tier
that fits it, pack the tiers from longest to shortest, fill remaining space from the shorter tiers,
and group sequences with the same tier and similar attention cost into training steps.

Documents are hash-partitioned into pools of bounded size, which are packed independently. This
mixes the sources, shuffles the token ids only once, and leaves one underfilled sequence per pool.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartsift.llm.batches import (
    TOKEN_ID,
    Ragged,
    lengths_to_offsets,
    make_arrow_udf,
    working_memory,
)
from chartsift.llm.tokenizing import TextEncoder
from chartsift.operators.sizing import find_hot_groups

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier bigint, step_id bigint"
)
# Sequence and step ids store the pool id in the high bits and a per-pool index in the low bits.
_POOL_SHIFT = 32


class Piece(NamedTuple):
    """A slice of ``length`` tokens, beginning at ``start``, of the pool's document at ``row``."""

    length: int
    row: int
    start: int


class Window(NamedTuple):
    """A packed sequence: its context length and the pieces it contains."""

    tier: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    tokens_per_step: int = 32_768,
    pool_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence.

    ``start`` is the piece's token offset in the document and ``offset`` is that in the sequence.
    ``tier`` is the sequence length. Sequences are filled exactly, except for the last one in a
    pool, which is padded to the longest tier. Sequences that share a ``step_id`` have the same tier
    and total ``tokens_per_step`` tokens; the last step of a tier in a pool may have fewer. A
    document is split only if it exceeds the longest tier or no whole one fits the remaining space.

    All rows are packed, including those with a null or duplicate ``doc_id``. Null text is treated
    as empty, and a document with no tokens produces no pieces. Other columns are ignored. The
    result is independent of row order and partitioning, unless a ``doc_id`` is a hot key.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or tokens_per_step < tiers[-1]:
        raise ValueError(
            "tiers must be positive, and a step must hold the longest of them"
        )
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda t: encoder.encode(t).to_binary(), "binary"
    )
    dtype = encoder.dtype

    def pack_pool(pool: pa.Table) -> pa.Table:
        with working_memory():
            pool = pool.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
            ids = Ragged.of(pool["ids"].combine_chunks(), dtype)
            steps = build_balanced_steps(
                pack_tiers(ids.lengths.tolist(), tiers), tokens_per_step
            )
            return _build_piece_table(
                steps, pool["doc_id"], ids, pool["pool"][0].as_py() << _POOL_SHIFT
            )

    pooled_df = docs.select(
        "doc_id",
        _assign_pool(docs, pool_bytes, seed).alias("pool"),
        encode_udf("text").alias("ids"),
    )
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its tier and its piece ``lengths``."""
    padding = lit(np.array([pad_id], TOKEN_ID).tobytes())
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequence_tokens = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_tokens = rpad(
        sequence_tokens, (col("tier") * TOKEN_ID.itemsize).cast("int"), padding
    )
    group_cols = "sequence_id", "step_id", "tier"
    return (
        pieces.groupBy(*group_cols)
        .agg(sorted_pieces.alias("pieces"))
        .select(
            *group_cols,
            padded_tokens.alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Pack documents of the given lengths into windows. ``tiers`` must be sorted ascending."""
    pending = _TierQueues(tiers)
    for row, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            pending.route(Piece(min(tiers[-1], length - start), row, start))
    windows = []
    for tier, queue in reversed(list(zip(tiers, pending.queues))):
        while queue:
            pieces, remaining = [], tier
            while remaining and (
                piece := pending.take_whole(remaining) or pending.take_part(remaining)
            ):
                pieces.append(piece)
                remaining -= piece.length
            windows.append(
                Window(
                    tier - remaining if tier - remaining in tiers else tiers[-1], pieces
                )
            )
    return windows


def build_balanced_steps(
    windows: list[Window], tokens_per_step: int
) -> Iterator[tuple[Window, ...]]:
    """Yield steps with equal token counts, grouped by attention cost to balance device load."""
    sorted_windows = sorted(
        windows, key=attrgetter("tier", "attention_cost"), reverse=True
    )
    for tier, tier_windows in groupby(sorted_windows, attrgetter("tier")):
        yield from batched(tier_windows, tokens_per_step // tier)


class _TierQueues:
    """Per-tier queues of pending pieces, sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self.tiers = tiers
        self.queues: list[list[Piece]] = [[] for _ in tiers]

    def route(self, piece: Piece) -> None:
        insort(self.queues[bisect_left(self.tiers, piece.length)], piece)

    def take_whole(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits ``capacity`` from the highest tier that has one."""
        for queue in reversed(self.queues):
            if n_fitting := bisect_right(queue, capacity, key=attrgetter("length")):
                return queue.pop(n_fitting - 1)
        return None

    def take_part(self, capacity: int) -> Piece | None:
        """Split the shortest piece, return its first ``capacity`` tokens and requeue the rest."""
        for queue in self.queues:
            if queue:
                length, row, start = queue.pop(0)
                self.route(Piece(length - capacity, row, start + capacity))
                return Piece(capacity, row, start)
        return None


def _assign_pool(docs: DataFrame, pool_bytes: int, seed: int) -> Column:
    """Return each row's pool id. Hot keys are salted with the input partition id to avoid skew."""
    row_bytes = zeroifnull(octet_length("text")) + 64
    n_pools = math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / pool_bytes)
    hot_groups, _ = find_hot_groups(docs, xxhash64("doc_id"))
    salt = when(
        xxhash64("doc_id").isin([key for key, _ in hot_groups]), spark_partition_id()
    )
    return pmod(xxhash64(lit(seed), "doc_id", "text", salt), lit(n_pools))


def _build_piece_table(
    steps: Iterator[tuple[Window, ...]],
    doc_ids: pa.ChunkedArray,
    ids: Ragged,
    base_id: int,
) -> pa.Table:
    placements = []
    windows = (
        (step_idx, window) for step_idx, step in enumerate(steps) for window in step
    )
    for sequence_idx, (step_idx, window) in enumerate(windows):
        offset = 0
        for piece in window.pieces:
            placements.append((*piece, sequence_idx, offset, window.tier, step_idx))
            offset += piece.length
    length, row, start, sequence, offset, tier, step = (
        np.array(placements, np.int64).reshape(-1, 7).T
    )
    token_slices = (
        ids[row_idx][begin : begin + size] for size, row_idx, begin, *_ in placements
    )
    flat_ids = np.concatenate([ids.values[:0], *token_slices], dtype=TOKEN_ID)
    return pa.table(
        {
            "doc_id": doc_ids.take(row).cast(pa.int64()),
            "start": start,
            "length": length,
            "ids": Ragged(flat_ids, lengths_to_offsets(length)).to_binary(),
            "doc_tokens": ids.lengths[row],
            "sequence_id": base_id + sequence,
            "offset": offset,
            "tier": tier,
            "step_id": base_id + step,
        }
    )
