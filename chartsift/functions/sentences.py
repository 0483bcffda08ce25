"""Split notes into sentences with exact offsets.

Spark's built-in split functions do not return offsets, so this uses an Arrow UDF. It finds the
sentence boundaries for a whole batch of notes with vectorised operations on their bytes.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chartsift.functions.scanning import (
    group_into_lists,
    from_bytes,
    contains_any,
    to_bytes,
    find_pattern_indices,
)
from chartsift.functions.sentence_cues import (
    detect_line_boundaries,
    detect_continuations,
)
from chartsift.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_SENTENCE_FIELDS = "sent_num: int, sent_start: int, sentence: string"
_CONTEXT_FIELDS = "before: array<string>, after: array<string>, patterns: array<int>"
_SPACES = string.whitespace.encode()
_CLOSERS = b"\"')]"


@dataclass(frozen=True)
class SentenceSplitter:
    """Splits after ``.``, ``!`` or ``?`` and at blank lines, and wraps long sentences at a space.

    With ``knows_abbreviations``, it does not split at titles, initials, abbreviations or list
    numbers, and adds splits after quoted sentences, before list items and after unpunctuated lines.
    Sentences are trimmed and numbered from 0; offsets and lengths are in code points.
    """

    max_length: int = 200
    knows_abbreviations: bool = False

    def sentences(self, text: Column | str) -> Column:
        """Return all sentences of a text as ``array<struct<sent_num, sent_start, sentence>>``."""

        @arrow_udf(f"array<struct<{_SENTENCE_FIELDS}>>")
        def split_sentences(texts: pa.Array) -> pa.Array:
            parent_indices, sentences = self.split(texts)
            return group_into_lists(
                sentences.to_struct_array(), parent_indices, len(texts)
            )

        return split_sentences(text)

    def sentences_with(
        self, text: Column | str, patterns: Sequence[str], context_size: int = 0
    ) -> Column:
        """Return the sentences that match any of the RE2 ``patterns`` after lowercasing.

        Each result includes the indices of the matching ``patterns`` and up to ``context_size``
        sentences ``before`` and ``after`` it. Texts with no match are skipped before splitting.
        """

        @arrow_udf(f"array<struct<{_SENTENCE_FIELDS}, {_CONTEXT_FIELDS}>>")
        def find_matching_sentences(texts: pa.Array) -> pa.Array:
            parent_indices, sentences = self.split(
                pc.if_else(contains_any(texts, patterns), texts, None)
            )
            match_indices = np.flatnonzero(
                contains_any(sentences["sentence"], patterns)
            )
            matches = sentences.take(match_indices)
            for side, shifts in (
                ("before", range(-context_size, 0)),
                ("after", range(1, context_size + 1)),
            ):
                context = _get_context_sentences(
                    sentences["sentence"], parent_indices, match_indices, shifts
                )
                matches = matches.append_column(side, context)
            matches = matches.append_column(
                "patterns", find_pattern_indices(matches["sentence"], patterns)
            )
            return group_into_lists(
                matches.to_struct_array(), parent_indices[match_indices], len(texts)
            )

        return find_matching_sentences(text)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        """Split a batch of texts. Return each sentence's parent text index, and the sentences."""
        data, text_offsets = to_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        segments = from_bytes(data, boundaries)
        left_trimmed = pc.ascii_ltrim_whitespace(segments)
        lengths = pc.utf8_length(left_trimmed).to_numpy()
        non_blank = np.flatnonzero(lengths)
        parent_indices = (
            np.searchsorted(text_offsets, boundaries[non_blank], side="right") - 1
        )
        # Convert the boundaries from bytes to code points, the unit of all offsets computed below.
        code_points = np.append(0, np.cumsum(pc.utf8_length(segments)))
        text_starts = code_points[np.searchsorted(boundaries, text_offsets)]
        starts = (
            code_points[non_blank + 1]
            - lengths[non_blank]
            - text_starts[parent_indices]
        )
        sentences = {
            "sent_num": pa.array(
                np.arange(len(non_blank)) - parent_indices.searchsorted(parent_indices),
                pa.int32(),
            ),
            "sent_start": pa.array(starts, pa.int32()),
            "sentence": pc.ascii_rtrim_whitespace(left_trimmed.take(non_blank)).cast(
                pa.string()
            ),
        }
        return parent_indices, pa.record_batch(sentences)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return sorted byte offsets that split the data into sentences and blank segments."""
        line_offsets = _merge(text_offsets, _find_char_offsets(b"\n", data))
        lines = from_bytes(data, line_offsets)
        paragraph_offsets = _merge(
            text_offsets, line_offsets[:-1][np.asarray(pc.ascii_is_space(lines))]
        )
        punctuation_ends = 1 + _find_char_offsets(b".!?", data)
        boundaries = _merge(
            paragraph_offsets, _filter_offsets_by_char(_SPACES, data, punctuation_ends)
        )
        if self.knows_abbreviations:
            interior_ends = punctuation_ends[~np.isin(punctuation_ends, text_offsets)]
            delimiter_ends = 1 + _filter_offsets_by_char(_CLOSERS, data, interior_ends)
            candidates = _merge(
                boundaries, _filter_offsets_by_char(_SPACES, data, delimiter_ends)
            )
            sentence_ends = candidates[1:][
                ~detect_continuations(from_bytes(data, candidates))
            ]
            boundaries = _merge(
                paragraph_offsets,
                sentence_ends,
                line_offsets[1:-1][detect_line_boundaries(lines)],
            )
        return _merge(boundaries, self._wraps(data, boundaries))

    def _wraps(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to wrap segments longer than ``max_length``.

        Segments wrap at the last space within the limit, preferring one not preceded by a period.
        """
        chunk_pattern = f".{{1,{self.max_length}}}"
        alternatives = rf"{chunk_pattern}+\Z|{chunk_pattern}(?<![\s.])(?=\s)|{chunk_pattern}(?=\s)|{chunk_pattern}"
        line_regex = re.compile(rf"\s*+(?:{alternatives})", re.ASCII | re.DOTALL)
        wrap_offsets = []
        for i in np.flatnonzero(np.diff(boundaries) > self.max_length):
            encoded = data[boundaries[i] : boundaries[i + 1]].tobytes().rstrip()
            lines = line_regex.findall(encoded.decode(errors="surrogateescape"))
            byte_lengths = [
                len(line.encode(errors="surrogateescape")) for line in lines
            ]
            wrap_offsets.extend(boundaries[i] + np.cumsum(byte_lengths))
        return np.array(wrap_offsets, np.int64)


PLAIN = SentenceSplitter()
ABBREVIATION_AWARE = SentenceSplitter(knows_abbreviations=True)


def _find_char_offsets(characters: bytes, data: np.ndarray) -> np.ndarray:
    """Return all offsets in ``data`` at which any of the characters occurs."""
    return np.flatnonzero(
        reduce(np.logical_or, (data == character for character in characters))
    )


def _filter_offsets_by_char(
    characters: bytes, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Keep only the offsets that point to one of the characters in ``data``."""
    valid_offsets = offsets[offsets < len(data)]
    return valid_offsets[np.isin(data[valid_offsets], list(characters))]


def _get_context_sentences(
    sentences: pa.Array,
    parent_indices: np.ndarray,
    match_indices: np.ndarray,
    shifts: range,
) -> pa.ListArray:
    """For each match, return the sentences at relative positions ``shifts`` in the same text."""
    context_indices = match_indices[:, None] + np.array(shifts, int)
    in_bounds = (context_indices >= 0) & (context_indices < len(parent_indices))
    mask = in_bounds & (
        parent_indices.take(context_indices, mode="clip")
        == parent_indices[match_indices, None]
    )
    return group_into_lists(
        sentences.take(context_indices[mask]), mask.nonzero()[0], len(match_indices)
    )


def _merge(*offsets: np.ndarray) -> np.ndarray:
    return np.sort(np.concatenate(offsets), kind="stable")
