"""Tests for the string kernel against its definition and the toxicity classifier on held-out text.

The insults and their obfuscated variants are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from chartsift.llm import string_kernel
from chartsift.llm.toxicity import (
    label_sentences,
    train_on_documents,
    train_on_sentences,
)
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, toxic int"


def make_sentence(seed: int, insult: str | None = None) -> str:
    words = generate_words(seed, 10)
    words[seed % 10] = insult or words[seed % 10]
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_sentence(i), 0) for i in range(800)]
    rows += [(make_sentence(i, INSULTS[i % 5]), 1) for i in range(800, 1000)]
    edge_cases = [
        (None, 1),
        ("", 0),
        ("no label", None),
        ("other label", 7),
        *rows[:50],
    ]
    return train_on_sentences(
        spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA), n_landmarks=128
    )


def predictions(spark, model, texts) -> list[int]:
    scored_df = model.score(create_documents_df(spark, list(enumerate(texts))))
    return [
        row.predicted
        for row in sorted(scored_df.select("doc_id", "predicted").collect())
    ]


def test_kernel_sums_gap_weighted_common_subsequences():
    def to_unit_vector(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for length in string_kernel.SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded)), length):
                if (
                    skipped := indices[-1] - indices[0] + 1 - length
                ) <= string_kernel.MAX_SKIPPED:
                    weights["".join(padded[i] for i in indices)] += (
                        string_kernel.SKIP_DECAY**skipped
                    )
        return Counter(
            {key: w / math.hypot(*weights.values()) for key, w in weights.items()}
        )

    words = ["nitwit", "nitxwit", "niitwiit", "twit", "a", "aaaaaa", "crétin", "日本語"]
    vectors = list(map(to_unit_vector, words))
    expected = [
        [sum(left[key] * right[key] for key in left) for right in vectors]
        for left in vectors
    ]
    assert string_kernel.compute_kernel_matrix(words, words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_classifies_held_out_sentences(spark, model):
    texts = [
        make_sentence(i, INSULTS[i % 5] if i % 2 else None) for i in range(2000, 2400)
    ]
    assert predictions(spark, model, texts) == [0, 1] * 200


def test_detects_obfuscated_insults(spark, model):
    obfuscated = (
        "NITWIT",
        "n.i.t.w.i.t",
        "b l o c k h e a d",
        "dim_wad!!!",
        "you,nitwit,you",
        "blockxhead",
        "scouundrel",
        "scoundqrel",
        "dimmwad",
        "créetin",
    )
    predicted = predictions(
        spark,
        model,
        [make_sentence(3000 + i, word) for i, word in enumerate(obfuscated)],
    )
    assert dict(zip(obfuscated, predicted)) == dict.fromkeys(obfuscated, 1)


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(1, 50_000)
    assert predictions(spark, model, [text, f"{text} {' '.join(INSULTS)}"]) == [0, 1]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCS, (99, make_sentence(1, "nitwit"))])
    )
    scored_rows = (
        model.score(docs_df).select("doc_id", "predicted", "toxic", "score").collect()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    expected = [(doc_id, 0, "theirs") for doc_id, _ in EDGE_CASE_DOCS] + [
        (99, 1, "theirs")
    ]
    assert_same_rows([row[:3] for row in scored_rows], expected)
    assert_same_rows(model.drop_toxic(docs_df), docs_df.filter("NOT doc_id <=> 99"))
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_toxic_document_labels_propagate_only_to_toxic_sentences(spark):
    rng, rows = random.Random(0), []
    for i in range(300):
        sentences = [make_sentence(10 * i + j) for j in range(6)]
        if i % 5 == 0:
            sentences[rng.randrange(6)] = make_sentence(i, rng.choice(INSULTS))
        rows.append((" ".join(sentences), int(i % 5 == 0)))
    labelled_rows = label_sentences(
        spark.createDataFrame(rows, LABELLED_SCHEMA)
    ).collect()
    assert Counter(row.toxic for row in labelled_rows) == {0: 240 * 6, 1: 60}
    assert all(
        row.toxic == any(word in row.text for word in INSULTS) for row in labelled_rows
    )


def test_duplicated_toxic_document_does_not_cause_false_positives(spark):
    rows = [(generate_text(k, 60), 0) for k in range(300)]
    rows += [(f"{generate_text(k, 60)} {INSULTS[k % 5]}", 1) for k in range(300, 360)]
    rows += [
        (f"{make_sentence(k)} {generate_text(999, 200)} nitwit", 1) for k in range(400)
    ]
    model = train_on_documents(
        spark.createDataFrame(rows, LABELLED_SCHEMA), n_landmarks=128, rounds=2
    )
    texts = [
        generate_text(999, 200),
        *(f"{generate_text(1000, 60)} {insult}" for insult in INSULTS),
    ]
    assert predictions(spark, model, texts) == [0, 1, 1, 1, 1, 1]


@pytest.mark.parametrize("rows", [[], [("only clean text", 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows):
    model = train_on_documents(spark.createDataFrame(rows, LABELLED_SCHEMA), rounds=1)
    assert predictions(spark, model, ["nitwit", "", None]) == [0, 0, 0]
