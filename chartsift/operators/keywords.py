"""Keyword search over notes.

A phrase is a set of words. It matches a note that contains all of them as whole words, ignoring
order and case. Matching is evaluated per row, so note text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    transform,
    when,
)

from chartsift.functions.arrays import bind_once
from chartsift.functions.columns import prevent_inlining, complex_literal
from chartsift.functions.scanning import find_vocabulary_words
from chartsift.functions.text import extract_words
from chartsift.sources.frames import collect_bounded, create_local_dataframe
from chartsift.sources.schemas import TEXT, build_schema

Phrase = tuple[str, ...]

MAX_PROXIMITY_DISTANCE = 5


def parse_phrases(lines: DataFrame) -> list[Phrase]:
    """Parse keyword lines into distinct phrases, each a sorted tuple of unique words."""
    rows = collect_bounded(lines.select(extract_words("line_text")), "keyword lines")
    return sorted({tuple(sorted(set(words))) for (words,) in rows if words})


def flag_hits(notes: DataFrame, phrases: Sequence[Phrase]) -> DataFrame:
    """Add ``is_hit`` to indicate whether any phrase matches; it is false for null text."""
    return _match_phrases(notes, phrases).select(
        *notes.columns, (size("phrases") > 0).alias("is_hit")
    )


def filter_keyword_hits(notes: DataFrame, phrases: Sequence[Phrase]) -> DataFrame:
    """Return notes that match at least one phrase, preserving duplicate rows."""
    return flag_hits(notes, phrases).filter("is_hit").drop("is_hit")


def count_phrase_hits(notes: DataFrame, phrases: Sequence[Phrase]) -> DataFrame:
    """Count notes, patients and exclusively matched notes per phrase, including zero counts."""
    hits = (
        _match_phrases(notes, phrases)
        .withColumn("is_sole", size("phrases") == 1)
        .select(
            "note_id",
            "patient_id",
            "is_sole",
            explode("phrases.phrase").alias("phrase"),
        )
        .distinct()
    )
    phrase_rows = [(" ".join(phrase),) for phrase in phrases]
    all_phrases = create_local_dataframe(
        notes.sparkSession, phrase_rows, build_schema(phrase=TEXT)
    )
    return (
        hits.unionByName(all_phrases, allowMissingColumns=True)
        .groupBy("phrase")
        .agg(
            count("note_id").alias("n_notes"),
            count_distinct("patient_id").alias("n_patients"),
            count_if("is_sole").alias("n_sole_notes"),
        )
    )


def find_proximity_hits(
    notes: DataFrame,
    phrases: Sequence[Phrase],
    max_distance: int = MAX_PROXIMITY_DISTANCE,
) -> DataFrame:
    """Find notes where all words of a multi-word phrase occur within ``max_distance`` positions.

    ``distance`` is the minimum distance, in words, from the first matched word to the last.
    """
    offsets = sequence(lit(0), lit(max_distance))

    def distance_from(first: Column, index: Column) -> Column:
        lookahead = transform(offsets, lambda offset: get("keywords", index + offset))
        positions = transform(
            "word_nos", lambda word_no: array_position(lookahead["word_no"], word_no)
        )
        last = get(lookahead, array_max(positions).cast("int") - 1)
        is_phrase_start = array_contains("word_nos", first["word_no"]) & (
            array_min(positions) > 0
        )
        return when(is_phrase_start, last["position"] - first["position"])

    return (
        _match_phrases(notes, [phrase for phrase in phrases if len(phrase) > 1])
        .select("note_id", "keywords", inline("phrases"))
        .withColumn(
            "distance",
            prevent_inlining(array_min(transform("keywords", distance_from))),
        )
        .filter(col("distance") <= max_distance)
        .select("note_id", "phrase", "distance")
        .distinct()
    )


def _match_phrases(notes: DataFrame, phrases: Sequence[Phrase]) -> DataFrame:
    """Add ``keywords`` (occurrences of phrase words) and ``phrases`` (matching phrases).

    Phrases are indexed by first word and checked only against notes that contain that word.
    """
    vocabulary = sorted({word for phrase in phrases for word in phrase})
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    phrase_index: list[list[dict]] = [[] for _ in vocabulary]
    for phrase in phrases:
        word_nos = [word_to_index[word] for word in phrase]
        phrase_index[word_nos[0]].append(
            {"phrase": " ".join(phrase), "word_nos": word_nos}
        )
    by_first_word = complex_literal(
        phrase_index, "array<array<struct<phrase: string, word_nos: array<int>>>>"
    )

    def find_matching_phrases(note_word_nos: Column) -> Column:
        candidates = flatten(
            transform(note_word_nos, lambda word_no: get(by_first_word, word_no))
        )
        return F.filter(
            candidates, lambda x: size(array_except(x["word_nos"], note_word_nos)) == 0
        )

    matched_phrases = bind_once(
        array_distinct("keywords.word_no"), find_matching_phrases
    )
    with_keywords = notes.withColumn(
        "keywords", find_vocabulary_words("note_text", vocabulary)
    )
    return with_keywords.withColumn("phrases", prevent_inlining(matched_phrases))
