"""Search a text for many words or patterns at once.

Spark has no multi-pattern search. ``contains`` scans the text once per word, and Java's regex
engine tries the branches of an alternation one by one. These Arrow UDFs use a hash set or an RE2
automaton instead, whose cost per byte is nearly independent of lexicon size. They are only a
prefilter; Spark applies the full matching rules afterwards.

Words are lowercased runs of ASCII letters. Patterns are RE2 patterns that match within a word.
"""

from collections.abc import Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from chartsift.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_LETTERS_ONLY = bytes(
    byte if bytes([byte]).isalpha() else ord(" ") for byte in range(256)
).lower()
# Keeps each compiled alternation within RE2's per-automaton memory limit.
_PATTERNS_PER_AUTOMATON = 500


def find_vocabulary_words(text: Column | str, vocabulary: Sequence[str]) -> Column:
    """Find all ``vocabulary`` word occurrences, in order, as ``array<struct<word_no, position>>``.

    ``word_no`` is the word's index in the vocabulary; adjacent words in the text have consecutive
    positions. A null text yields an empty array.
    """
    vocabulary_array = pa.array(vocabulary, pa.large_string())

    @arrow_udf("array<struct<word_no: int, position: int>>")
    def locate_words(texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        word_nos = pc.index_in(words.values, value_set=vocabulary_array)
        match_indices = np.flatnonzero(word_nos.is_valid())
        offsets = words.offsets.to_numpy()
        parent_indices = np.searchsorted(offsets, match_indices, side="right") - 1
        positions = pa.array(match_indices - offsets[parent_indices], pa.int32())
        matches = pa.record_batch(
            {"word_no": word_nos.take(match_indices), "position": positions}
        )
        return group_into_lists(matches.to_struct_array(), parent_indices, len(texts))

    return locate_words(text)


def build_vocabulary(df: DataFrame, text_col: str) -> DataFrame:
    """Return each distinct ``word`` in a text column, deduplicating within each batch first."""

    def extract_distinct_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            words = pc.unique(_split_words(batch[text_col]).values)
            yield pa.record_batch(
                {"word": words.filter(pc.not_equal(words, "")).cast(pa.string())}
            )

    return (
        df.select(text_col).mapInArrow(extract_distinct_words, "word string").distinct()
    )


def patterns_found(text: Column | str, patterns: Sequence[str]) -> Column:
    """Return the indices of the ``patterns`` that match the text."""

    @arrow_udf("array<int>")
    def find_patterns(texts: pa.Array) -> pa.Array:
        return find_pattern_indices(
            pc.if_else(contains_any(texts, patterns), texts, None), patterns
        )

    return find_patterns(text)


def contains_any(texts: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the texts that match any pattern after lowercasing."""
    lowercased = pc.ascii_lower(texts)
    mask = np.zeros(len(texts), bool)
    for pattern_batch in batched(patterns, _PATTERNS_PER_AUTOMATON):
        mask |= has_match(lowercased, "|".join(pattern_batch))
    return mask


def find_pattern_indices(texts: pa.Array, patterns: Sequence[str]) -> pa.ListArray:
    """Return the indices of the patterns matching each text. An empty pattern matches all texts."""
    # Keeping only the words that match a non-empty pattern leaves few distinct texts to scan.
    matching_words = _find_matching_words(
        texts, [pattern for pattern in patterns if pattern]
    )
    encoded = pc.binary_join(matching_words, " ").dictionary_encode()
    match_matrix = np.zeros((len(encoded.dictionary), len(patterns)), bool)
    for i, pattern in enumerate(patterns):
        match_matrix[:, i] = has_match(encoded.dictionary, pattern)
    parent_indices, pattern_indices = match_matrix.nonzero()
    return group_into_lists(
        pa.array(pattern_indices, pa.int32()), parent_indices, len(match_matrix)
    ).take(encoded.indices)


def has_match(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain an RE2 match, without lowercasing them."""
    return np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))


def group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset :][: len(filled) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and boundary offsets."""
    n_strings = max(len(offsets) - 1, 0)
    return pa.LargeStringArray.from_buffers(
        n_strings, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _find_matching_words(texts: pa.Array, patterns: Sequence[str]) -> pa.ListArray:
    words = _split_words(texts)
    encoded = words.values.dictionary_encode()
    match_indices = np.flatnonzero(
        contains_any(encoded.dictionary, patterns)[encoded.indices.to_numpy()]
    )
    offsets = np.searchsorted(match_indices, words.offsets)
    return pa.ListArray.from_arrays(
        offsets, words.values.take(match_indices).cast(pa.string())
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    data, offsets = to_bytes(texts)
    return pc.ascii_split_whitespace(
        from_bytes(data.tobytes().translate(_LETTERS_ONLY), offsets)
    )
