"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from chartsift.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    brute_force_components,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[i : i + shingle_size]), 42)
        for i in starts
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def reference_components(simhashes, max_distance: int = 3) -> dict:
    edges = (
        pair
        for pair in combinations(set(simhashes), 2)
        if hamming_distance(*pair) <= max_distance
    )
    return brute_force_components(simhashes, edges)


@pytest.fixture(scope="module")
def corpus():
    """Return rows, fingerprints and groups for edge cases and chains of single-word edits."""
    rows = list(EDGE_CASE_DOCS)
    for chain_id in range(12):
        words = generate_words(chain_id, 300)
        for step in range(10):
            words[31 * step] = "changed"
            rows.append((1000 - 10 * chain_id - step, " ".join(words)))
    simhashes = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(simhashes)
    return rows, simhashes, [components[simhash] for simhash in simhashes]


@given(
    st.lists(st.none() | st.text("aB É\t\n\x0b\x1c\u00a0"), min_size=1),
    st.integers(1, 5),
)
def test_fingerprints_match_reference(texts, shingle_size):
    expected = [reference_fingerprint(text, shingle_size) for text in texts]
    assert (
        fingerprints(pa.array(texts, pa.string()), shingle_size).to_pylist() == expected
    )


def test_groups_match_brute_force(spark, corpus, as_if_large):
    rows, simhashes, groups = corpus
    memberships = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, rows)
        if doc_id is not None
    ]
    min_id_by_group = dict(sorted(memberships, reverse=True))
    assert len(set(groups)) < len(set(simhashes)) - 30
    assert_same_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, rows))
        ),
        [
            (doc_id, simhash, min_id_by_group.get(group))
            for (doc_id, _), simhash, group in zip(rows, simhashes, groups)
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    rows, _, groups = corpus
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    sorted_by_id = sorted(
        zip(groups, rows), key=lambda pair: (pair[1][0] is None, pair[1][0] or 0)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), dict(reversed(sorted_by_id)).values()
    )


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_oversized_buckets_preserves_components(spark, max_distance):
    rng = random.Random(1)
    base_hash = rng.getrandbits(64)
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(3, 6)) for _ in range(250))
    simhashes = {
        to_signed_int64(base_hash ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": list(simhashes)}))
    edges = find_hamming_edges(fingerprints_df, max_distance, max_bucket=48).collect()
    expected = reference_components(simhashes, max_distance)
    assert 1 < len(set(expected.values())) < len(simhashes)
    assert brute_force_components(simhashes, edges) == expected


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
