"""Fuzzy matching of words in the notes against known terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    substr,
    transform,
)

from chartsift.functions.scanning import build_vocabulary
from chartsift.functions.text import extract_words
from chartsift.operators.lookups import LookupTable
from chartsift.sources.workspace import checkpoint_dataframe

MIN_TERM_LENGTH = 6
MAX_EDIT_DISTANCE = 2


def find_spelling_variants(notes: DataFrame, term_categories: DataFrame) -> DataFrame:
    """Find and count unknown words within two edits of a sufficiently long single-word term.

    Scans the notes twice: once to build the vocabulary and once to count the matched variants.
    """
    variants = checkpoint_dataframe(
        find_fuzzy_matches(build_vocabulary(notes, "note_text"), term_categories)
    )
    occurrences = notes.select(
        "note_id", posexplode(extract_words("note_text")).alias("position", "word")
    )
    return (
        LookupTable(variants.select("word").distinct(), "word")
        .join(occurrences, "left_semi")
        .distinct()
        .groupBy("word")
        .agg(
            count_distinct("note_id").alias("n_notes"),
            count("*").alias("n_occurrences"),
        )
        .join(variants, "word")
        .select(*variants.columns, "n_notes", "n_occurrences")
    )


def find_fuzzy_matches(
    distinct_words: DataFrame, term_categories: DataFrame
) -> DataFrame:
    """Pair each unknown ``word`` with every similar ``norm_term`` and their edit ``distance``.

    Uses symmetric deletion: words within two edits become equal after deleting at most two letters
    from each. These deletion variants are the join key, so the Levenshtein distance is only
    computed for candidate pairs.
    """
    known_terms = term_categories.select("norm_term").distinct()
    eligible_terms = known_terms.filter(
        col("norm_term").rlike(rf"\A[a-z]{{{MIN_TERM_LENGTH},}}\z")
    )
    max_length = eligible_terms.agg(F.max(length("norm_term"))).first()[0] or 0
    in_length_range = length("word").between(
        MIN_TERM_LENGTH - MAX_EDIT_DISTANCE, max_length + MAX_EDIT_DISTANCE
    )
    return (
        distinct_words.filter(in_length_range)
        .join(known_terms.toDF("word"), "word", "left_anti")
        .select("word", _explode_deletion_variants("word"))
        .join(
            eligible_terms.select("norm_term", _explode_deletion_variants("norm_term")),
            "form",
        )
        .select("word", "norm_term", levenshtein("word", "norm_term").alias("distance"))
        .filter(col("distance") <= MAX_EDIT_DISTANCE)
        .distinct()
    )


def _explode_deletion_variants(column: str) -> Column:
    def generate_deletions(variant: Column) -> Column:
        # The last index is past the end of the string, so the unchanged input is included too.
        indices = sequence(lit(0), length(variant))
        return transform(
            indices, lambda i: concat(left(variant, i), substr(variant, i + 2))
        )

    variants = array(column)
    for _ in range(MAX_EDIT_DISTANCE):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return explode(variants).alias("form")
