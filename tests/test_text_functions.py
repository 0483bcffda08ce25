"""Tests for sentence splitting, anchors, match spans and markers. All text is synthetic."""

import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import assume, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, size

from chartsift.functions.anchors import extract_anchor_sets
from chartsift.functions.arrays import binary_search_last, prefix_sums
from chartsift.functions.markers import highlight_as_html, to_model_input, tokenize
from chartsift.functions.scanning import contains_any, find_pattern_indices
from chartsift.functions.sentences import ABBREVIATION_AWARE, SentenceSplitter
from chartsift.functions.spans import delimit_matches, extract_match_spans
from chartsift.functions.text import normalize_term, extract_words
from tests import by_hand
from tests.support import to_tuples

thorough_settings = hypothesis_settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)

TEXT_PARTS = ("bc", "\r\n", *"aé🙂.!?  \n\t\x0b\xa0\x1c")
PATTERN_PARTS = (
    *(
        "abc",
        "cab",
        "a",
        "B",
        "c",
        "?",
        "*",
        "+",
        "{0,1}",
        "{2}",
        "|",
        r"\b",
        r"\s",
        ".",
        "[ab]",
    ),
    *("(abc)", "(?:bca|cab)", "(abc|)", "(?!abc)", "(?=bca)", "(?<!cab)", "(?i:ABC)"),
)


def joined_text_strategy(parts, max_parts):
    return st.lists(st.sampled_from(parts), max_size=max_parts).map("".join)


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@thorough_settings
@given(
    st.lists(st.none() | joined_text_strategy(TEXT_PARTS, 40), max_size=5),
    st.integers(1, 12),
)
def test_splitter_matches_reference(texts, limit):
    batch = pa.array(["cut. off", *texts, "too"], pa.string())[1:-1]
    text_indices, sentences = SentenceSplitter(limit).split(batch)
    actual = [
        (text_index, *row.values())
        for text_index, row in zip(text_indices, sentences.to_pylist())
    ]
    assert actual == [
        (text_index, sent_num, *sentence)
        for text_index, text in enumerate(texts)
        for sent_num, sentence in enumerate(by_hand.sentences(text, limit))
    ]


def test_splitting_is_independent_of_adjacent_notes():
    parts = ("Dr.", "mg.", "1.", "word", "Word", "===", '"', " ", "\n")
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(20_000)]
    separated_texts = [note for text in texts for note in (text, "\n\n")]
    actual, expected = (
        ABBREVIATION_AWARE.split(pa.array(batch))[1]
        for batch in (texts, separated_texts)
    )
    assert actual.equals(expected)


@pytest.mark.parametrize(
    "sentences",
    [
        ["Seen by Dr. Quov and Mrs. T. Ulm.", "Doing well."],
        ["Take 5 mg. twice daily, e.g. with meals.", "Stop at 20 mg.", "Call us."],
        ["Use drops b.i.d. for a week.", "Then p.r.n.", "Return in May."],
        ["Plan: 1. Rest.", "2. Fluids.", "3. Recheck."],
        ["Low vitamin D.", "Fever of 38 C.", "Has MS.", "Pulse 56.", "Stable."],
        ['Says "I am fine."', 'Asked "why?" twice (in vain.)', "Left."],
        ["Was unsure... will think.", "Any pain?", "None!"],
    ],
)
def test_abbreviations_do_not_end_sentences(sentences):
    _, actual = ABBREVIATION_AWARE.split(pa.array([" ".join(sentences)]))
    assert actual["sentence"].to_pylist() == sentences


@pytest.mark.parametrize(
    "sentences",
    [
        ["Plan:", "1. Rest", "2) fluids", "- recheck in May", "=====", "signed"],
        ["Prefers to decide with family", "Pain free for 9 days."],
        [
            "Pt is an Outer\nIslander born in\nVelmora, seen by Dr.\nQuov for chest\npain."
        ],
    ],
)
def test_splitter_distinguishes_sentence_breaks_from_line_wraps(sentences):
    _, actual = ABBREVIATION_AWARE.split(pa.array(["\r\n".join(sentences)]))
    assert actual["sentence"].to_pylist() == sentences


def test_splits_after_abbreviation_at_paragraph_or_note_end_but_not_length_limit():
    texts = [
        "Ask the Dr.\n\nNext",
        "Ask the Dr.",
        " next",
        "x" * 190 + " with Dr. Quov",
    ]
    _, actual = ABBREVIATION_AWARE.split(pa.array(texts))
    expected = [
        "Ask the Dr.",
        "Next",
        "Ask the Dr.",
        "next",
        "x" * 190 + " with",
        "Dr. Quov",
    ]
    assert actual["sentence"].to_pylist() == expected


@pytest.mark.parametrize(
    ("pattern", "anchors"),
    [
        (r"(?i)\b(free\s+)?Tessuvan\b", ("tessuvan",)),
        (r"\bsorr?umi", ("sorrumi", "sorumi")),
        (r"dr\.\s+(quov|tavrosi)", ("quov", "tavrosi")),
        (r"(?<!harbour\s)quov", ("quov",)),
        (r"quov|\d+", ("",)),
        (r"(?x) q u o v  # not this", ("",)),
        (r"(?iu)kaldiru", ("ald",)),
        (r"\Qquov\E?", ("quo",)),
    ],
)
def test_extracts_anchors_from_pattern(pattern, anchors):
    assert extract_anchor_sets(pattern)[0] == anchors


def test_extracts_all_required_anchor_sets():
    pattern = r"(?i)\b(velmoran|druvamese)\s+(summer\s+)?(wall clock)"
    assert extract_anchor_sets(pattern) == [
        ("druvamese", "velmoran"),
        ("clock",),
        ("wall",),
    ]


@thorough_settings
@given(joined_text_strategy(PATTERN_PARTS, 6))
def test_every_match_contains_anchor_from_each_set(pattern):
    try:
        compiled = re.compile(pattern)
    except re.error:
        assume(False)
    anchor_sets = extract_anchor_sets(pattern)
    rng = random.Random(0)
    for _ in range(200):
        text = "".join(
            rng.choices(("abc", "cab", "bca", "ab", "a", "B", "c", " "), k=6)
        )
        for match in compiled.finditer(text):
            assert all(
                any(anchor in match.group().lower() for anchor in anchors)
                for anchors in anchor_sets
            )


def test_pattern_search_ignores_case_and_spans_multiple_automata():
    patterns = [f"q{'u' * length}v" for length in range(1, 700)]
    texts = pa.array([f"a {patterns[650].upper()}s, Quv", "none", None])
    assert contains_any(texts, patterns).tolist() == [True, False, False]
    assert find_pattern_indices(texts, [*patterns, ""]).to_pylist() == [
        [0, 650, 699],
        [699],
        [699],
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        r"(?i)\s*tea\b",
        r"(?<!dr\s)tea",
        r"\b(tea)?",
        r"\(\$1\\\)",
        r"a|\s+",
        r"\A.",
        "🙂+",
    ],
)
def test_match_spans_agree_with_reference_regex(spark, pattern):
    text = r"tea 🙂🙂 dr tea  TEA é ($1\) teatea"
    matches = by_hand.compile_java_regex(pattern).finditer(text)
    expected = [
        (match.group(), match.end()) for match in matches if match.group().strip()
    ]
    assert (
        to_tuples(
            evaluate_column(
                spark, extract_match_spans(delimit_matches(lit(text), pattern))
            )
        )
        == expected
    )


def test_prefix_sums_and_binary_search_across_array_lengths(spark):
    arrays_df = spark.range(35).select(
        expr("slice(sequence(1, 40), 1, int(id))").alias("items")
    )
    result_df = arrays_df.select(
        "items",
        prefix_sums(col("items"), size("items")),
        binary_search_last(col("items"), lambda item: item <= 17),
        binary_search_last(col("items"), lambda item: item <= 0),
    )
    for items, sums, last_match, no_match in result_df.collect():
        assert sums == list(accumulate(items))
        assert (last_match, no_match) == (min(len(items), 17) or None, None)


def test_extract_words_excludes_non_ascii_letters_that_case_fold_to_ascii(spark):
    assert evaluate_column(spark, extract_words(lit(" \u212aelvin, İle café's"))) == [
        "elvin",
        "le",
        "caf",
        "s",
    ]


def test_normalize_term(spark):
    assert (
        evaluate_column(spark, normalize_term(lit("-New-Town / East, ")))
        == "new town   east"
    )


def test_highlighting_escapes_html_except_highlight_tags(spark):
    html = evaluate_column(spark, highlight_as_html(lit("<b>&amp; [term] x [/TERM]")))
    assert html == "<pre>&lt;b&gt;&amp;amp; <span class='highlight'> x </span></pre>"


def test_markers_are_separate_tokens(spark):
    text = lit(" a[TERM]b\xa0c[/TERM].\n d")
    assert evaluate_column(spark, tokenize(text)) == [
        "a",
        "[TERM]",
        "b\xa0c",
        "[/TERM]",
        ".",
        "d",
    ]
    assert evaluate_column(spark, to_model_input(text, 3)) == "a [TERM] b\xa0c"
