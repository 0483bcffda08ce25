"""Test that chat formatting round-trips and the loss mask covers only assistant responses.

All conversation turns here are synthetic test data.
"""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartsift.llm.chat import MARKERS, ChatTemplate, format_conversations, decode_turns
from chartsift.llm.queries import BYTE_TOKENIZER, chat_round_trip
from chartsift.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKER_INJECTIONS = st.lists(
    st.sampled_from([*MARKERS, *"<[\\ é", "/s>", "INST]", "<|endoftext|>"])
)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(get_tokenizer_path(BYTE_TOKENIZER))


def read_back(sequences_df, template) -> list[tuple]:
    turns_df = decode_turns(sequences_df, template).orderBy(
        "conv_id", "part", "turn_no"
    )
    return [
        tuple(row)
        for row in turns_df.select("conv_id", "role", "text", "loss_text").collect()
    ]


@given(text=MARKER_INJECTIONS.map("".join))
def test_escaping_covers_all_special_tokens_and_is_reversible(template, text):
    escaped = template.escape(text)
    assert not any(token in escaped for token in (*MARKERS, "<|endoftext|>"))
    assert template.unescape(escaped) == text


def test_escaping_preserves_unrelated_backslashes_and_brackets(template):
    assert template.escape(r"C:\dir a[\d] <b>") == r"C:\dir a[\d] <b>"


@pytest.mark.parametrize("learn_stop", [False, True])
def test_short_conversation_token_ids_and_loss_mask(learn_stop):
    template = ChatTemplate(get_tokenizer_path(BYTE_TOKENIZER), learn_stop)
    turns = template.segments(["user", "assistant"], ["</s>", "Hello world"])
    ids, mask = template.assemble(sum(turns, []))
    markers = "<s>", "[INST]", "[/INST]", "[ANSWER]", "</s>"
    assert ids[ids > 50_256].tolist() == [
        template.reserved_ids[marker] for marker in markers
    ]
    assert np.flatnonzero(mask[::-1]).tolist() == [0] * learn_stop + [1, 2]
    rendered = "".join(turn[-1] for turn in template.parse(ids, mask))
    assert rendered == r"<s>[INST]<\/s>[/INST][ANSWER]Hello world</s>"


def test_edge_case_rows_round_trip(spark, template):
    ordered_turns = [
        (None, 0, "user", "no conversation"),
        (1, None, "system", "no turn number"),
        (1, -3, None, "no role"),
        (1, 0, "[TEXT] tool", "[/ROLE]"),
        (1, 1, "assistant", "tied"),
        (1, 1, "user", "twice"),
        (1, 1, "user", "twice"),
        *((2, 100 * k, "assistant", text) for k, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(ordered_turns[::-1], TURNS_SCHEMA)
    )
    assert read_back(format_conversations(turns_df, template), template) == [
        (conv_id, role or "", text or "", (text or "") * (role == "assistant"))
        for conv_id, _, role, text in ordered_turns
    ]
    assert read_back(format_conversations(turns_df.limit(0), template), template) == []


def test_long_conversation_is_split_across_partitions_and_rows(
    spark, template, as_if_large
):
    turns_df = spark.createDataFrame(
        [(1, k, "user", f"turn {k}") for k in range(500)], TURNS_SCHEMA
    )
    sequences_df = format_conversations(
        turns_df, template, part_turns=50, row_tokens=64
    )
    sizes = sequences_df.selectExpr(
        "spark_partition_id() AS task", "length(loss_mask) AS n"
    ).collect()
    assert len({row.task for row in sizes}) > 3 and max(row.n for row in sizes) < 80
    assert [turn[2] for turn in read_back(sequences_df, template)] == [
        f"turn {k}" for k in range(500)
    ]


def test_short_and_long_conversations_are_hashed_consistently(spark, as_if_large):
    turn_counts = {None: 600, 1: 900, 2: 3, 3: 256, 4: 257}
    rows = [
        (conv_id, k, "user", f"turn {k}")
        for conv_id, n in turn_counts.items()
        for k in range(n)
    ]
    transcripts = (
        "".join(f"user\nturn {k}\n" for k in range(n)).encode()
        for n in turn_counts.values()
    )
    expected = zip(
        turn_counts,
        turn_counts.values(),
        (hashlib.sha256(text).hexdigest() for text in transcripts),
    )
    digests_df = chat_round_trip(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    assert_same_rows(digests_df.select("conv_id", "n_turns", "turns_sha256"), expected)
