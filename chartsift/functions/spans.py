"""Extract Java regex matches with their offsets, which Spark has no built-in function for."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    length,
    regexp_replace,
    size,
    split,
    transform,
)

from chartsift.functions.arrays import prefix_sums, bind_once

# A sequence of noncharacters, which Unicode reserves for internal use.
_MATCH_DELIMITER = "\ufdd0\ufdef\ufdd7"


def delimit_matches(text: Column | str, pattern: Column | str) -> Column:
    """Insert a delimiter before and after every match in the text."""
    return regexp_replace(text, pattern, f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}")


def extract_match_spans(delimited_text: Column, *, keep_blank: bool = False) -> Column:
    """Return the non-empty delimited matches, in order, as ``array<struct<raw_term, stop>>``.

    ``stop`` is the match's exclusive end offset, in code points. Splitting on the delimiter yields
    alternating non-matching and matching parts, whose cumulative lengths are the offsets.
    """
    content_pattern = "(?s)." if keep_blank else r"\S"

    def build_spans(parts: Column) -> Column:
        end_offsets = prefix_sums(transform(parts, length), size(parts))
        spans = arrays_zip(parts, end_offsets).cast(
            "array<struct<raw_term: string, stop: int>>"
        )
        return F.filter(
            spans,
            lambda span, i: (i % 2 == 1) & span["raw_term"].rlike(content_pattern),
        )

    return bind_once(split(delimited_text, _MATCH_DELIMITER), build_spans)
