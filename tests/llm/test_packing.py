"""Test that sequence packing includes every token exactly once and fills the sequences."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartsift.llm.packing import (
    assemble_sequences,
    build_balanced_steps,
    pack_documents,
    pack_tiers,
)
from chartsift.llm.queries import WORD_TOKENIZER
from chartsift.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    unpack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOCS = [(100 + k, generate_text(k, 1 + k * k % 700)) for k in range(200)]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(WORD_TOKENIZER), end_id=2)


@given(st.lists(st.integers(0, 100)))
def test_each_token_is_packed_once_and_only_last_window_may_be_partial(lengths):
    windows = pack_tiers(lengths, [4, 8, 32])
    pieces = [piece for window in windows for piece in window.pieces]
    positions = [
        (row, start + k) for length, row, start in pieces for k in range(length)
    ]
    assert sorted(positions) == [
        (row, k) for row, length in enumerate(lengths) for k in range(length)
    ]
    pad_lengths = [
        window.tier - sum(piece.length for piece in window.pieces) for window in windows
    ]
    assert not any(pad_lengths[:-1]) and all(
        pad_length >= 0 for pad_length in pad_lengths
    )


def test_long_window_is_filled_with_whole_documents_from_shorter_tiers():
    windows = pack_tiers([3, 27, 8, 5, 1], [4, 8, 32])
    actual = [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert actual == [(32, [27, 5]), (8, [8]), (4, [3, 1])]


def test_steps_group_sequences_by_tier_and_similar_attention_cost():
    steps = list(
        build_balanced_steps(pack_tiers([32, 17, 15, 32, 18, 14, 8, 8], [8, 32]), 64)
    )
    costs = [[window.attention_cost for window in step] for step in steps]
    assert costs == [[1024, 1024], [520, 514], [64, 64]]


def test_pieces_and_sequences_preserve_token_ids_of_edge_case_rows(spark, encoder):
    rows = DOCS + EDGE_CASE_DOCS
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    packed_df = pack_documents(docs_df, encoder, pool_bytes=400_000)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    encoded_docs = [
        (doc_id, reference.encode(text or "").ids + [2]) for doc_id, text in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece.ids), piece.start)
    ) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )

    expected = defaultdict(list)
    for piece in pieces:
        assert piece.offset == len(expected[piece.sequence_id])
        expected[piece.sequence_id] += unpack_token_ids(piece.ids)
    sequences = assemble_sequences(packed_df, pad_id=7).collect()
    for sequence in sequences:
        ids = expected[sequence.sequence_id]
        assert unpack_token_ids(sequence.ids) == ids + [7] * (sequence.tier - len(ids))
    assert {sequence.tier for sequence in sequences} > {4096}
    assert sum(sum(sequence.lengths) < sequence.tier for sequence in sequences) <= 4


def test_packing_is_independent_of_row_order_and_partitioning(spark, encoder):
    ordered_df = create_documents_df(spark, DOCS, 1)
    reversed_df = create_documents_df(spark, DOCS[::-1], 7)
    assert_same_rows(
        *(
            pack_documents(df, encoder, pool_bytes=99_000)
            for df in (ordered_df, reversed_df)
        )
    )


def test_heavily_duplicated_row_is_distributed_across_pools(
    spark, encoder, as_if_large
):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 50))] * 600 + DOCS[:20], 8
    )
    duplicates_df = pack_documents(docs_df, encoder, pool_bytes=20_000).filter(
        "doc_id = 1 AND start = 0"
    )
    pool_counts = Counter(piece.sequence_id >> 32 for piece in duplicates_df.collect())
    assert pool_counts.total() == 600 and max(pool_counts.values()) <= 300


def test_input_without_tokens_returns_no_rows(spark, encoder):
    assert pack_documents(create_documents_df(spark, []), encoder).collect() == []
    no_eos_encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER))
    assert (
        pack_documents(
            create_documents_df(spark, [(1, None)]), no_eos_encoder
        ).collect()
        == []
    )
