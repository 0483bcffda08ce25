"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Following Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007), the 64 bits are split
into ``max_distance + 3`` blocks. Fingerprints within that Hamming distance match on at least three
blocks, so joining on every combination of three finds all such pairs. At a distance of 3 the join
key has about 32 bits, so unrelated fingerprints rarely collide, even among billions.

Identical fingerprints are deduplicated before the join. Oversized buckets are split again in the
same way, on the bits not yet in their key. Each bucket emits only enough edges to connect its
near-duplicates, rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from chartsift.functions.columns import complex_literal
from chartsift.llm.batches import (
    Ragged,
    slice_by_size,
    lengths_to_offsets,
    make_arrow_udf,
)
from chartsift.operators.components import contract_to_stars, find_connected_components
from chartsift.operators.lookups import salted_join
from chartsift.sources.workspace import checkpoint_dataframe

HASH_SEED = 42
KEY_BLOCKS = 3
MAX_BUCKET_SIZE = 512

_ALL_BITS = (1 << 64) - 1
_MEMBERS_PER_SLICE = 1 << 13
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. A null or blank text has fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. Rows with a null id are matched normally;
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprinted = _compute_fingerprints(docs, shingle_words)
    return salted_join(
        fingerprinted,
        _find_component_leaders(fingerprinted, max_distance),
        "fingerprint",
        "inner",
    ).select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum id is kept. Ties are broken by row hashes.
    """
    leaders = _find_component_leaders(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    leader_keys = leaders.select(col("leader").alias("identity")).distinct()
    metadata_json = to_json(struct("*").dropFields("text"))
    keyed_docs = docs.select(
        _document_key(),
        xxhash64(metadata_json).alias("tie_break"),
        struct("*").alias("document"),
    )
    # Spark also applies the per-key limit before the shuffle, so duplicates do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy("tie_break")
    )
    deduplicated = keyed_docs.withColumn("copy_no", row_number).filter("copy_no = 1")
    return deduplicated.join(leader_keys, "identity", "left_semi").select("document.*")


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute 64-bit SimHashes by a strict per-bit majority vote of the shingles' XXH64 hashes."""
    hashes = hash_shingles(texts, shingle_words)
    bin_offsets = hashes.owners() << 8
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) << 8).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges that transitively connect ``fingerprint`` values within ``max_distance`` bits.

    The values must be distinct. Pairwise comparison is limited to ``max_bucket`` values per bucket.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of max_bucket"
        )
    blocks = _split_bits(_ALL_BITS, max_distance + KEY_BLOCKS)
    masks = [
        _to_signed_int64(sum(key_blocks))
        for key_blocks in combinations(blocks, KEY_BLOCKS)
    ]
    keyed = distinct_fingerprints.withColumn(
        "mask", explode(complex_literal(masks, "array<bigint>"))
    )
    bucket_keys = ["mask", "block"]
    is_oversized = col("count") > max_bucket
    bounded_buckets = []
    while True:
        keyed = keyed.select("fingerprint", "mask", expr("fingerprint & mask AS block"))
        # Spark can split skewed join partitions only if the bucket sizes are materialised first.
        sizes = checkpoint_dataframe(
            keyed.groupBy(*bucket_keys).count().filter("count > 1")
        )
        candidates = checkpoint_dataframe(keyed.join(sizes, bucket_keys))
        bounded_buckets.append(candidates.filter(~is_oversized))
        masks = [
            mask
            for (mask,) in sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks:
            break
        extended_mask = explode(_extend_masks(masks, max_distance))
        keyed = candidates.filter(is_oversized).withColumn("mask", extended_mask)
    return (
        reduce(DataFrame.union, bounded_buckets)
        .groupBy(*bucket_keys)
        .agg(collect_list("fingerprint").alias("members"))
        .select("members")
        .mapInArrow(
            partial(_link_bucket_members, max_distance), "node bigint, root bigint"
        )
    )


def _document_key() -> Column:
    """Build a key that distinguishes texts sharing an id and sorts null ids last."""
    is_null_id = isnull("doc_id").alias("lacks_id")
    text_hash = xxhash64("text").alias("hash")
    return struct(is_null_id, col("doc_id"), text_hash).alias("identity")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = make_arrow_udf(docs.sparkSession, fingerprint_fn, "bigint")("text")
    return checkpoint_dataframe(
        docs.select(_document_key(), fingerprint.alias("fingerprint"))
    )


def _find_component_leaders(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, its component's minimum document key."""
    distinct_fingerprints = checkpoint_dataframe(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    # Checkpoint the edges: they depend on which buckets share a batch, so recomputing may differ.
    edges = checkpoint_dataframe(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = distinct_fingerprints.join(roots, "fingerprint", "left")
    components = components.withColumn("root", coalesce("root", "fingerprint"))
    leaders = components.groupBy("root").agg(F.min("first").alias("leader"))
    return salted_join(components, leaders, "root", "inner", roots).select(
        "fingerprint", "leader"
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    """Hash each text's shingles. Whitespace is collapsed so that each shingle is a byte slice."""
    content = Ragged.of(pc.ascii_lower(texts)).closed_with(ord(" "))
    is_whitespace = (content.values == ord(" ")) | (content.values - ord("\t") < 5)
    transitions = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts, ends = transitions[::2], transitions[1::2]
    keep_mask = ~is_whitespace
    keep_mask[ends], content.values[ends] = True, ord(" ")
    normalised = content.values[keep_mask].tobytes()
    word_offsets = lengths_to_offsets(ends - starts + 1)

    words = Ragged(np.arange(len(starts)), np.searchsorted(starts, content.bounds))
    n_shingles = np.minimum(
        words.lengths, np.maximum(words.lengths - shingle_words + 1, 1)
    )
    text_idx = words.owners()
    start_idx = np.flatnonzero(
        words.values - words.bounds[text_idx] < n_shingles[text_idx]
    )
    end_idx = np.minimum(
        start_idx + shingle_words, words.bounds[text_idx[start_idx] + 1]
    )
    spans = zip(word_offsets[start_idx].tolist(), (word_offsets[end_idx] - 1).tolist())
    shingles = (normalised[start:end] for start, end in spans)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return Ragged(
        np.fromiter(hashes, "<u8", len(start_idx)), lengths_to_offsets(n_shingles)
    )


def _split_bits(bits: int, n_blocks: int) -> list[int]:
    set_bits = [1 << position for position in range(64) if bits >> position & 1]
    return [sum(set_bits[block::n_blocks]) for block in range(n_blocks)]


def _to_signed_int64(bits: int) -> int:
    return (bits + (1 << 63) & _ALL_BITS) - (1 << 63)


def _extend_masks(masks: list[int], max_distance: int) -> Column:
    """Extend a row's mask by each block of unmasked bits. Near-duplicates match on at least one."""
    extended_masks = {
        mask: [
            _to_signed_int64(mask | block)
            for block in _split_bits(~mask, max_distance + 1)
        ]
        for mask in masks
    }
    return complex_literal(extended_masks, "map<string, array<bigint>>")[
        col("mask").cast("string")
    ]


def _link_bucket_members(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances within each bucket and contract matching pairs to star graphs."""
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for rows in slice_by_size(sizes, _MEMBERS_PER_SLICE):
            members = batch["members"][rows].flatten().to_numpy()
            bucket_end = np.repeat(np.cumsum(sizes[rows]), sizes[rows])
            indices, pairs = np.arange(len(members)), []
            for offset in range(1, sizes[rows].max()):
                indices = indices[indices + offset < bucket_end[indices]]
                pair = members[np.stack([indices, indices + offset])]
                distance = np.bitwise_count((pair[0] ^ pair[1]).view(np.uint64))
                pairs.append(pair[:, distance <= max_distance])
            yield contract_to_stars(
                pa.record_batch(list(np.hstack(pairs)), ["node", "root"])
            )
