"""Tests for rule files, keyword files and term suggestions. All rules and notes are synthetic."""

import logging
import random
from itertools import product

from pyspark.sql.functions import col, explode, lit, posexplode, regexp_extract_all

from chartsift.functions.sentences import ABBREVIATION_AWARE
from chartsift.operators.categories import TermMap
from chartsift.operators.keywords import find_proximity_hits, parse_phrases
from chartsift.operators.matching import (
    split_note_sentences,
    find_sentence_matches,
    term_matches,
)
from chartsift.operators.rules import Rule, RuleSet, validate_rules
from chartsift.operators.spelling import find_spelling_variants
from chartsift.operators.suggestions import SuggestionThresholds, suggest_terms
from chartsift.plans import lexicon
from chartsift.sources.lexicon_files import read_lines
from tests import by_hand
from tests.support import assert_same_rows, make_input_df, make_notes_df, to_tuples

LINE_VALIDATION_CASES = {
    r"\btea\b@drink": (r"\btea\b", "drink", "usable"),
    " a@b.invalid @ mail\r": (" a@b.invalid ", "mail", "usable"),
    "two\nlines@x": ("two\nlines", "x", "usable"),
    r"(?<=a{1,3})\p{IsLatin}++@java": (r"(?<=a{1,3})\p{IsLatin}++", "java", "usable"),
    r"\b@bound": (r"\b", "bound", "usable"),
    "tea": (None, None, "no_delimiter"),
    "(tea@ \t": ("(tea", "", "no_identifier"),
    "(tea@drink": ("(tea", "drink", "bad_pattern"),
    "(?P<name>tea)@python": ("(?P<name>tea)", "python", "bad_pattern"),
    "(tea)?@drink": ("(tea)?", "drink", "matches_empty"),
    "@drink": ("", "drink", "matches_empty"),
}
JAVA_SYNTAX = r"""
    ? ?? ?+ * + {0} {0,1} {2} | ( ) ^ $ . ] } # \b \B \s* \R \1 \Q \E \x61 \0141 \pL \( [ab] [^a]
    []a] [a[bc]] (abc) (?:bca|cab) (abc|) (?!abc) (?<=abc) (?>abc) (?<n>cab) (?i) (?x) (?iu) é 🙂
""".split()


def test_validate_rules_assigns_status_to_each_line(spark):
    lines = [*LINE_VALIDATION_CASES, "", " \t\r"]
    lines_df = make_input_df(
        spark, "rule_lines", [("terms", i, line) for i, line in enumerate(lines)]
    )
    expected = [
        ("terms", i, *parsed) for i, parsed in enumerate(LINE_VALIDATION_CASES.values())
    ]
    assert_same_rows(validate_rules(lines_df), expected)


def test_rule_file_check_accepts_rules_that_compile(spark, any_tables):
    usable_df = lexicon.rule_file_check(spark, any_tables).filter("status = 'usable'")
    expected = [
        (rule_file, line_no, identifier)
        for rule_file in ("terms", "terms_draft", "exclusions")
        for line_no, _, identifier in by_hand.rules(any_tables, rule_file)
    ]
    assert_same_rows(usable_df.select("rule_file", "line_no", "identifier"), expected)


def test_rule_set_preserves_file_order_and_logs_invalid_lines(spark, folder, caplog):
    path = folder.write_file(
        "terms.txt", "\ufeffzebra @last\r\n\r\n(oops@bad\r\nant@first"
    )
    with caplog.at_level(logging.WARNING):
        rules = RuleSet.from_lines(read_lines(spark, path), "terms.txt")
    assert list(rules) == [Rule(1, "zebra ", "last"), Rule(4, "ant", "first")]
    assert "terms.txt, line 3 is not used: bad_pattern" in caplog.text


def test_keyword_lines_are_parsed_as_word_sets(spark, folder):
    path = folder.write_file(
        "keywords.txt", "Outer Isle \n--\n\nisle, OUTER outer\nQuov\n"
    )
    assert parse_phrases(read_lines(spark, path)) == [("isle", "outer"), ("quov",)]


def test_proximity_search_returns_minimum_distance_in_any_word_order(spark):
    notes_df = make_notes_df(
        spark, "b x x a", "a x x x b", "a x x x b. A", "a a a", None
    )
    assert_same_rows(
        find_proximity_hits(notes_df, [("a", "b")], 3), [(0, "a b", 3), (2, "a b", 1)]
    )


def test_title_lookbehind_requires_abbreviation_aware_splitter(spark):
    notes_df = make_notes_df(spark, "Seen by Dr. Quov. Born in Quov.")
    rules = RuleSet([Rule(1, r"(?<!Dr\. )Quov", "place")])
    assert_same_rows(term_matches(notes_df, rules).select("span_start"), [(12,), (26,)])
    assert_same_rows(
        term_matches(notes_df, rules, ABBREVIATION_AWARE).select("span_start"), [(26,)]
    )


def test_prefilters_drop_no_matches_for_random_java_patterns(spark):
    rng = random.Random(3)
    literals = ["abc", "cab", "Bca", "a", "b", "C"]
    patterns = (
        "".join(rng.choices(literals * 6 + JAVA_SYNTAX, k=4)) for _ in range(600)
    )
    lines = [("terms", i, f"{pattern}@any") for i, pattern in enumerate(patterns)]
    rules = RuleSet.from_lines(make_input_df(spark, "rule_lines", lines))
    text_parts = [*literals, "ABC", "bca", " ", ". ", "\n", "é", "🙂", "]"]
    notes_df = make_notes_df(
        spark, *("".join(rng.choices(text_parts, k=14)) for _ in range(100))
    )
    exploded_rules = posexplode(lit([rule.pattern for rule in rules])).alias(
        "rule_no", "pattern"
    )
    matches = explode(regexp_extract_all("sentence", "pattern", 0)).alias("raw_term")
    expected_df = (
        split_note_sentences(notes_df)
        .select("*", exploded_rules)
        .select("note_id", "sent_num", "rule_no", matches)
        .filter(col("raw_term").rlike(r"\S"))
    )
    assert_same_rows(
        find_sentence_matches(notes_df, rules).select(expected_df.columns), expected_df
    )


def test_empty_matches_do_not_shift_offsets_after_emoji(spark):
    rules = RuleSet([Rule(1, r"(?=\S)(Quov)?", "place")])
    matches_df = term_matches(make_notes_df(spark, "🙂🙂 Quov"), rules)
    assert_same_rows(matches_df.select("span_start", "span_end"), [(3, 6)])


def test_note_with_invalid_utf8_does_not_fail_partition(spark):
    # Deliberately corrupted: invalid UTF-8 bytes in a sentence long enough to be wrapped.
    rows = [(0, b"\xff " * 150 + b"Quov"), (1, b"In Quov")]
    notes_df = spark.createDataFrame(rows, "note_id bigint, note_text binary").coalesce(
        1
    )
    notes_df = notes_df.withColumn("note_text", notes_df["note_text"].cast("string"))
    matches_df = term_matches(notes_df, RuleSet([Rule(1, "Quov", "place")]))
    assert_same_rows(matches_df.select("instance_id"), [("0_300_303",), ("1_3_6",)])


def test_suggestions_seed_later_iterations(spark):
    first_templates = (
        "Pt is of {} descent.",
        "Her father was {} too.",
        "Speaks fluent {} daily.",
    )
    second_templates = (
        "Raised among {} people.",
        "Calls himself {} now.",
        "Wed in {} style.",
    )
    texts = [
        *(
            template.format(word)
            for template in first_templates
            for word in ("Alpan", "Betan", "Gaman", "Newan")
        ),
        *(
            template.format(word)
            for template in second_templates
            for word in ("Alpan", "Betan", "Newan", "Latan")
        ),
        *(template.format("Ruled") for template in first_templates),
        "Speaks fluent nonsense daily. More nonsense here.",
        None,
    ]
    seed_terms = [
        (term, "Eastreach", None, None) for term in ("alpan", "betan", "gaman")
    ]
    rules = RuleSet([Rule(1, "(?i)ruled", "covered")])
    term_map = TermMap(make_input_df(spark, "term_categories", seed_terms))
    suggestions_df = suggest_terms(make_notes_df(spark, *texts), rules, term_map)
    expected = [(1, "newan", "Eastreach"), (2, "latan", "Eastreach")]
    assert_same_rows(suggestions_df.select("iteration", "word", "category1"), expected)


def test_suggestions_iterate_until_convergence(spark):
    words = [letter * 5 for letter in "abcdefgh"]
    contexts = [
        (i, word, suffix)
        for i in range(5)
        for word in words[i : i + 4]
        for suffix in "xyz"
    ]
    notes_df = make_notes_df(
        spark, *(f"{'q' * (i + 1)} {word} {suffix}." for i, word, suffix in contexts)
    )
    seeds_df = make_input_df(
        spark, "term_categories", [(term, "Broad", None, None) for term in words[:3]]
    )
    suggestions_df = suggest_terms(
        notes_df, RuleSet([]), TermMap(seeds_df), SuggestionThresholds(min_score=0.2)
    )
    assert_same_rows(
        suggestions_df.select("iteration", "word"), enumerate(words[3:], 1)
    )


def test_spelling_variants_and_suggestions_handle_large_term_map(spark):
    filler_terms = ("".join(letters) for letters in product("bcdfghj", repeat=6))
    terms = [
        (term, "Broad", None, None)
        for term in (*filler_terms, "velmoran", "alpan", "betan")
    ]
    terms_df = make_input_df(spark, "term_categories", terms)
    templates = "Is {} too.", "A {} man.", "In {} now."
    words = "velmoran", "alpan", "betan", "velmorian"
    notes_df = make_notes_df(
        spark, *(template.format(word) for template in templates for word in words)
    )
    assert len(terms) > 100_000
    assert_same_rows(
        find_spelling_variants(notes_df, terms_df), [("velmorian", "velmoran", 1, 3, 3)]
    )
    suggestions_df = suggest_terms(notes_df, RuleSet([]), TermMap(terms_df))
    assert_same_rows(
        suggestions_df.select("word", "similar_term"), [("velmorian", "velmoran")]
    )


def test_rules_with_unicode_case_folding_or_quoted_literals_keep_prefilters(spark):
    rules = RuleSet(
        [Rule(1, "(?iu)kelmoris", "folded"), Rule(2, r"\QQuov (1)\E", "quoted")]
    )
    assert rules.prefilters == ["elmor", "quov"]
    notes_df = make_notes_df(spark, "\u212aELMOR\u0131\u017f", "Quov (1)", "Quov 1")
    assert_same_rows(
        term_matches(notes_df, rules).select("instance_id"), [("0_0_7",), ("1_0_7",)]
    )


def test_suggestions_recover_held_out_terms(spark, sample_data):
    held_out = {"velmoran", "tessuvan", "druvamese"}
    rules = RuleSet(
        rule
        for rule in sample_data.rules("terms")
        if not any(
            by_hand.compile_java_regex(rule.pattern).search(term) for term in held_out
        )
    )
    terms_df = sample_data["term_categories"]
    term_map = TermMap(
        terms_df.filter(~terms_df["norm_term"].rlike("|".join(held_out)))
    )
    suggestions_df = suggest_terms(sample_data["notes"], rules, term_map)
    suggested_words = {word for (word,) in to_tuples(suggestions_df.select("word"))}
    assert held_out <= suggested_words
    assert not suggested_words & {"patient", "the", "pain", "mother", "clinic", "daily"}


def test_suggestion_inherits_category_of_similarly_spelled_term(spark, sample):
    suggestions_df = lexicon.suggest_lexicon_terms(spark, sample).filter(
        "word = 'xandrel'"
    )
    assert_same_rows(
        suggestions_df.select("similar_term", "category1"), [("xandrese", "Mainland")]
    )


def test_empty_input_returns_no_suggestions(spark, empty):
    assert lexicon.suggest_lexicon_terms(spark, empty).isEmpty()
