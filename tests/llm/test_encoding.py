"""Test that both encoders produce the same token ids as their reference libraries."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartsift.llm.piece_encoding import (
    BacktrackingSegmenter,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from chartsift.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from chartsift.llm.tokenizing import TextEncoder, get_tokenizer_path
from chartsift.llm.words import WordCache
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan

FRAGMENTS = [
    *" \n\t.,'sStaé1!\u00a0\u0085\u2028\u0301\u2581Σ",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
)


def assert_encoding_matches(encoder, reference_encode) -> None:
    def check_batch(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [ids.tolist() for ids in encoded] == [
            reference_encode(text or "") for text in texts
        ]

    check_batch(EDGE_CASE_TEXTS)
    settings(max_examples=300, deadline=None)(given(TEXTS)(check_batch))()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_reference(name):
    encoder = TextEncoder(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    assert encoder.cuts_words
    assert_encoding_matches(
        encoder, lambda text: reference.encode(text, add_special_tokens=False).ids
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    encoder = TextEncoder(str(tmp_path / "tokenizer.json"))
    reference = Tokenizer.from_str(json.dumps(config))
    assert not encoder.cuts_words
    assert_encoding_matches(
        encoder, lambda text: reference.encode(text, add_special_tokens=False).ids
    )


def test_word_cache_is_correct_after_eviction():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words.to_pylist()) or pc.utf8_upper(words),
        max_bytes=200,
    )
    for start in range(0, 200, 7):
        batch = ["often", *(f"word{k}" for k in range(start, start + 10)), "often"]
        assert cache(pa.array(batch)).to_pylist() == [word.upper() for word in batch]
    assert misses.count("often") == 1


def test_backtracking_matches_sentencepiece():
    model = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    assert_encoding_matches(
        PieceEncoder(model), SentencePieceProcessor(model_proto=model).encode
    )


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-4, 0)),
    st.text("abc", max_size=25),
)
def test_backtracking_matches_bpe_merging_for_any_scores_including_ties(scores, text):
    symbols = list(text)
    while candidates := [
        k for k in range(len(symbols) - 1) if symbols[k] + symbols[k + 1] in scores
    ]:
        best = max(candidates, key=lambda k: scores[symbols[k] + symbols[k + 1]])
        symbols[best] += symbols.pop(best + 1)
    assert BacktrackingSegmenter(scores).split(text) == symbols


def test_edge_case_rows_are_encoded_and_decoded_without_shuffle(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    docs_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_DOCS, "doc_id bigint, text string")
    )
    result_df = decode_pieces(encode_pieces(docs_df, path), path)
    expected_ids = [
        reference.encode(text or "", add_bos=True, add_eos=True)
        for _, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        [
            (row.doc_id, unpack_token_ids(row.ids), row.decoded, row.score)
            for row in result_df.collect()
        ],
        [
            (doc_id, ids, reference.decode(ids), "theirs")
            for (doc_id, _), ids in zip(EDGE_CASE_DOCS, expected_ids)
        ],
    )
    assert_same_rows(encode_pieces(docs_df, path, with_decoded=True), result_df)
    assert "Exchange" not in get_query_plan(result_df)
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), path), path
        ).collect()
        == []
    )


def test_null_text_without_bos_and_eos_has_no_token_ids(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        create_documents_df(spark, [(1, None)]), path, add_begin=False, add_end=False
    )
    assert_same_rows(decode_pieces(encoded_df, path), [(1, None, b"", "")])
