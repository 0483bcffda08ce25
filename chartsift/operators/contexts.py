"""Context windows around instances, used by exclusion rules, the classifier and reviewers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    replace,
    substr,
    transform,
)

from chartsift.functions.markers import wrap_in_markers
from chartsift.functions.sentences import PLAIN, SentenceSplitter
from chartsift.functions.text import collapse, count_leading_whitespace, strip
from chartsift.operators.matching import find_instances, select_note_texts
from chartsift.operators.rules import RuleSet

CONTEXT_WINDOW_SENTENCES = 2


def find_instances_with_context(
    notes: DataFrame,
    rules: RuleSet,
    splitter: SentenceSplitter = PLAIN,
    *,
    keep_unmatched: bool = False
) -> DataFrame:
    """Find instances with two sentences on each side, as input for the column functions below."""
    return find_instances(
        notes,
        rules,
        splitter,
        reach=CONTEXT_WINDOW_SENTENCES,
        keep_unmatched=keep_unmatched,
    )


def raw_context() -> Column:
    """Concatenate the context sentences, preserving their internal whitespace."""
    return concat_ws(" ", "before", "sentence", "after")


def context() -> Column:
    """Concatenate the context sentences, collapsing whitespace to single spaces."""
    return collapse(raw_context())


def marker_context() -> Column:
    """Return one sentence per line, marking each occurrence of the term in the matched sentence."""
    return _concat_context_lines(
        replace(collapse("sentence"), "matched_term", wrap_in_markers("matched_term"))
    )


def span_marker_context() -> Column:
    """Return one sentence per line, marking only the instance's own span."""
    term_offset = (
        col("span_start") - col("sent_start") + count_leading_whitespace("raw_term")
    )
    prefix = left("sentence", term_offset)
    suffix = substr("sentence", term_offset + length(strip("raw_term")) + 1)
    return _concat_context_lines(
        concat(collapse(prefix), wrap_in_markers("matched_term"), collapse(suffix))
    )


def build_instance_contexts(
    notes: DataFrame, rules: RuleSet, splitter: SentenceSplitter = PLAIN
) -> DataFrame:
    """Return each instance with its plain ``context`` and its ``marker_context``."""
    return find_instances_with_context(
        select_note_texts(notes), rules, splitter
    ).select(
        "instance_id",
        "note_id",
        "matched_term",
        context().alias("context"),
        marker_context().alias("marker_context"),
    )


def build_span_marked_contexts(
    notes: DataFrame, rules: RuleSet, splitter: SentenceSplitter = PLAIN
) -> DataFrame:
    """Return each instance with a ``marker_context`` in which only its own span is marked."""
    instances = find_instances_with_context(select_note_texts(notes), rules, splitter)
    return instances.select(
        "instance_id", "note_id", span_marker_context().alias("marker_context")
    )


def _concat_context_lines(marked_sentence: Column) -> Column:
    before, after = (transform(col_name, collapse) for col_name in ("before", "after"))
    return concat_ws("\n", before, marked_sentence, after)
