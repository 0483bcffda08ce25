"""Markers that delimit a term within its context, for model input and display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    instr,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    replace,
    split,
    substr,
    substring_index,
)

from chartsift.functions.text import normalize_whitespace

OPEN, CLOSE = "[TERM]", "[/TERM]"
MAX_TOKENS = 256

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_HIGHLIGHT_TAGS = {OPEN: "<span class='highlight'>", CLOSE: "</span>"}


def wrap_in_markers(term: Column | str) -> Column:
    """Wrap the term in markers, padding each marker with a space on both sides."""
    return concat(lit(f" {OPEN} "), term, lit(f" {CLOSE} "))


def upper_case_markers(text: Column | str) -> Column:
    """Convert the lowercase markers in legacy snippets to the current uppercase format."""
    return _replace_each(text, {OPEN.lower(): OPEN, CLOSE.lower(): CLOSE})


def has_marker_pair(
    text: Column | str, open_marker: str = OPEN, close_marker: str = CLOSE
) -> Column:
    """Check whether a closing marker appears anywhere after an opening one; false for null."""
    open_pos = instr(text, open_marker)
    return (
        isnotnull(text) & (open_pos > 0) & substr(text, open_pos).contains(close_marker)
    )


def word_after_term(text: Column | str) -> Column:
    """Return the lowercased word right after the first closing marker, or an empty string."""
    return lower(regexp_extract(text, r"\[/(?:TERM|term)\] *+([A-Za-z]*)", 1))


def highlight_as_html(text: Column | str) -> Column:
    """Render the text as escaped, preformatted HTML with the marked term highlighted."""
    escaped = _replace_each(upper_case_markers(text), _HTML_ENTITIES)
    return concat(lit("<pre>"), _replace_each(escaped, _HIGHLIGHT_TAGS), lit("</pre>"))


def tokenize(text: Column | str) -> Column:
    """Split the text on whitespace, preserving case and treating markers as separate tokens."""
    return array_remove(split(_pad_markers(text), " "), "")


def to_model_input(text: Column | str, max_tokens: int = MAX_TOKENS) -> Column:
    """Truncate the text to ``max_tokens`` tokens, joined by single spaces."""
    return substring_index(_pad_markers(text), " ", max_tokens)


def _pad_markers(text: Column | str) -> Column:
    return normalize_whitespace(
        _replace_each(text, {OPEN: f" {OPEN} ", CLOSE: f" {CLOSE} "})
    )


def _replace_each(text: Column | str, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
