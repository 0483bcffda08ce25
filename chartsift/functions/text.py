"""Text normalisation and word extraction. Whitespace and letters are always ASCII-only."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    isnull,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    split,
    translate,
    trim,
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(string.whitespace))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return isnull(text) | ~regexp_like(text, lit(r"\S"))


def count_leading_whitespace(text: Column | str) -> Column:
    """Count the leading whitespace characters in a non-blank text."""
    return regexp_instr(text, lit(r"\S")) - 1


def collapse(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    # Nearly all runs are already a single space, so skip those to avoid needless replacements.
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim both ends."""
    return trim(collapse(text))


def normalize_term(term: Column | str) -> Column:
    """Convert a cleaned term to its term map key: lowercase, with no commas, slashes or hyphens."""
    return trim(translate(lower(term), "/-,", "  "))


def extract_words(text: Column | str) -> Column:
    """Extract the words (runs of letters) in order, lowercased.

    Other characters are removed before lowercasing, because a few lowercase to ASCII letters.
    """
    return array_remove(split(lower(regexp_replace(text, "[^A-Za-z]+", " ")), " "), "")
