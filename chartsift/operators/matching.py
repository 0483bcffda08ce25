"""Sentence splitting and rule-based term matching for notes.

Each rule has a few literal anchors. A prefilter keeps sentences that contain any anchor, and each
rule's regex runs only on sentences with one of its own. The note text is dropped before any
shuffle; a single aggregation then deduplicates both identical spans and repeated notes.

Offsets are 0-based code points into ``note_text``, and ``span_end`` is inclusive. All note columns
except the text are passed through, so select the ones you need first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    explode_outer,
    flatten,
    inline_outer,
    isnotnull,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from chartsift.functions.arrays import binary_search_last
from chartsift.functions.scanning import patterns_found
from chartsift.functions.sentences import PLAIN, SentenceSplitter
from chartsift.functions.spans import delimit_matches, extract_match_spans
from chartsift.functions.text import (
    count_leading_whitespace,
    normalize_term,
    strip,
    normalize_whitespace,
)
from chartsift.operators.rules import RuleSet
from chartsift.sources.schemas import TERM_MATCHES


def select_note_texts(notes: DataFrame, *carried: str) -> DataFrame:
    """Select the note ID, note text and any ``carried`` pass-through columns."""
    return notes.select("note_id", *carried, "note_text")


def split_note_sentences(
    notes: DataFrame, splitter: SentenceSplitter = PLAIN
) -> DataFrame:
    """Return one row per note and sentence, with the sentence number and start offset."""
    # The output contains the full text, so here it is cheaper to deduplicate notes first.
    texts = select_note_texts(notes).dropna().distinct()
    return texts.select("note_id", F.inline(splitter.sentences("note_text")))


def find_sentence_matches(
    notes: DataFrame,
    rules: RuleSet,
    splitter: SentenceSplitter = PLAIN,
    *,
    reach: int = 0,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return one row per ``rule_no`` and non-blank match in a sentence, without deduplicating.

    Each row has the span and its ``raw_term``, the ``sentence`` with ``sent_num`` and
    ``sent_start``, and up to ``reach`` sentences ``before`` and ``after``. With ``keep_unmatched``,
    every note has at least one row, and unmatched rows have a null span.
    """
    inline, explode = (
        (inline_outer, explode_outer) if keep_unmatched else (F.inline, F.explode)
    )
    sentences = splitter.sentences_with("note_text", rules.prefilters, reach)
    return (
        notes.select("*", inline(sentences))
        .withColumn("rule_no", explode("patterns"))
        .select(
            "*", inline(extract_match_spans(_delimit_rule_matches("sentence", rules)))
        )
        .withColumns(_span_columns(col("sent_start") + col("stop")))
        .drop("note_text", "patterns", "stop")
    )


def find_note_matches(notes: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the span and ``raw_term`` for each ``rule_no`` and non-empty match in a whole note."""
    matches = extract_match_spans(
        _delimit_rule_matches("note_text", rules), keep_blank=True
    )
    return (
        notes.withColumn(
            "rule_no", F.explode(patterns_found("note_text", rules.prefilters))
        )
        .select("*", F.inline(matches))
        .withColumns(_span_columns(col("stop")))
        .drop("note_text", "stop")
    )


def find_instances(
    notes: DataFrame,
    rules: RuleSet,
    splitter: SentenceSplitter = PLAIN,
    *,
    reach: int | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return one row (an instance) per note and span, attributed to the first matching rule.

    If ``reach`` is set, the sentence columns from :func:`find_sentence_matches` are retained.
    """
    matches = find_sentence_matches(
        notes, rules, splitter, reach=reach or 0, keep_unmatched=keep_unmatched
    )
    if reach is None:
        matches = matches.drop("sentence", "sent_start", "before", "after")
    group_cols = [name for name in matches.columns if name != "rule_no"]
    first_rule = rules.at(F.min("rule_no"))
    first_rule_cols = (
        first_rule[name].alias(name) for name in ("line_no", "identifier")
    )
    return with_instance_columns(matches.groupBy(group_cols).agg(*first_rule_cols))


def with_instance_columns(spans: DataFrame) -> DataFrame:
    """Add ``instance_id``, ``matched_term`` and ``norm_term`` to note spans."""
    separator = lit("_")
    instance_cols = {
        "instance_id": concat(
            "note_id", separator, "span_start", separator, "span_end"
        ),
        "matched_term": normalize_whitespace("raw_term"),
    }
    return spans.withColumns(instance_cols).withColumn(
        "norm_term", normalize_term("matched_term")
    )


def term_matches(
    notes: DataFrame, rules: RuleSet, splitter: SentenceSplitter = PLAIN
) -> DataFrame:
    """Return all instances with their spans, first matching rules and normalised terms."""
    return find_instances(select_note_texts(notes), rules, splitter).select(
        TERM_MATCHES.names
    )


def find_longest_matches(
    notes: DataFrame, rules: RuleSet, splitter: SentenceSplitter = PLAIN
) -> DataFrame:
    """Return instances not contained in any other, each with its count of nested instances.

    Spans are compared within a sentence, so their number is bounded by the sentence length.
    """
    start = col("span_start")
    end = col("span_end")
    spans = collect_list(struct(start, end)).over(
        Window.partitionBy("note_id", "sent_num")
    )
    enclosing = F.filter(
        "spans", lambda span: (span["span_start"] <= start) & (span["span_end"] >= end)
    )
    nested = F.filter(
        "spans", lambda span: (span["span_start"] >= start) & (span["span_end"] <= end)
    )
    # Both arrays include the current span itself.
    n_covered = (size(nested) - 1).cast("bigint").alias("n_covered")
    return (
        find_instances(select_note_texts(notes), rules, splitter)
        .withColumn("spans", spans)
        .filter(size(enclosing) == 1)
        .select("instance_id", "note_id", start, end, "norm_term", n_covered)
    )


def find_whole_note_instances(
    notes: DataFrame, rules: RuleSet, splitter: SentenceSplitter = PLAIN
) -> DataFrame:
    """Match against whole notes so that lookbehinds can cross sentence boundaries.

    A match is kept if it fits in one sentence, ignoring surrounding whitespace. That sentence
    necessarily contains the rule's anchor, so other sentences can be skipped.
    """

    def with_sentence_number(match: Column) -> Column:
        term = match["raw_term"]
        start = match["stop"] - length(term) + count_leading_whitespace(term)
        start_sentence = binary_search_last(
            col("sentences"), lambda sentence: sentence["sent_start"] <= start
        )
        is_contained = start + length(strip(term)) <= start_sentence[
            "sent_start"
        ] + length(start_sentence["sentence"])
        return match.withField(
            "sent_num", when(is_contained, start_sentence["sent_num"])
        )

    matches = extract_match_spans(_delimit_rule_matches("note_text", rules))
    span_cols = "note_id", "span_start", "span_end", "sent_num"
    return (
        notes.withColumn(
            "sentences", splitter.sentences_with("note_text", rules.prefilters)
        )
        .withColumn("rule_no", F.explode(array_distinct(flatten("sentences.patterns"))))
        .select(
            "note_id", "rule_no", F.inline(transform(matches, with_sentence_number))
        )
        .filter(isnotnull("sent_num"))
        .withColumns(_span_columns(col("stop")))
        .groupBy(*span_cols, "raw_term")
        .agg(rules.at(F.min("rule_no"))["line_no"].alias("line_no"))
        .select(*span_cols, "line_no", "raw_term")
    )


def _delimit_rule_matches(text_col: str, rules: RuleSet) -> Column:
    return rules.apply("rule_no", lambda pattern: delimit_matches(text_col, pattern))


def _span_columns(stop: Column) -> dict[str, Column]:
    return {"span_start": stop - length("raw_term"), "span_end": stop - 1}
