"""Tokenization and feature extraction for the secret-detection sequence tagger.

A token is a run of letters, digits and ``+/_-``, or any other single visible character. Its
features cover its shape, the surrounding words and shapes, and the type of file it appears in.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartsift.llm.batches import Ragged, lengths_to_offsets
from chartsift.llm.crf import BEGIN, IMPOSSIBLE_SCORE, INSIDE, OUTSIDE

FEATURE_BITS = 18
# Token attributes used as features, keyed by offset from the current token.
FEATURE_TEMPLATES = {
    -3: ("cue",),
    -2: ("cue", "shape"),
    -1: ("cue", "shape", "word"),
    0: ("bias", "shape", "texture", "prefix", "word"),
    1: ("shape", "word"),
}
FEATURES_PER_TOKEN = sum(map(len, FEATURE_TEMPLATES.values())) + 1
# Substrings that suggest a credential follows.
CUE_PATTERN = (
    "pass|pwd|secret|token|key|auth|bearer|credential|cookie|session|signature"
)

# Bit flags for byte classes. Classes below MARK are word characters.
HEX_LETTER, LETTER, CAPITAL, DIGIT, JOINER, FOREIGN, MARK = (
    1 << bit for bit in range(7)
)
_CHARS_BY_CLASS = {
    MARK: string.punctuation,
    LETTER: string.ascii_lowercase,
    HEX_LETTER: "abcdef",
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    JOINER: "+/_-",
}
# Separator byte that never occurs in UTF-8, repeated so context features cannot cross texts.
_BORDER, _BORDER_WIDTH = 0xFF, 3
_LENGTH_BUCKETS = 2, 4, 6, 8, 12, 16, 20, 28, 40, 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenChain:
    """A batch of texts as one token sequence, with separator tokens after each text."""

    def __init__(self, texts: pa.Array):
        text_bytes = Ragged.of(texts)
        separator_offsets = np.repeat(text_bytes.bounds[1:], _BORDER_WIDTH)
        content = np.insert(text_bytes.values, separator_offsets, _BORDER)
        self._text_starts = lengths_to_offsets(text_bytes.lengths + _BORDER_WIDTH)
        self._continuations = np.flatnonzero(content & 0xC0 == 0x80)
        classes = _classify(content)
        in_word = np.pad(classes - 1 < MARK - 1, 1)
        is_punct = classes == MARK
        self._starts = np.flatnonzero(is_punct | in_word[1:-1] & ~in_word[:-2])
        self._ends = np.flatnonzero(is_punct | in_word[1:-1] & ~in_word[2:]) + 1
        tokens = Ragged(
            content[classes > 0], lengths_to_offsets(self._ends - self._starts)
        )
        encoded = tokens.to_binary().dictionary_encode()
        self._words = encoded.indices.to_numpy().astype(np.intp)
        self._traits = _traits(encoded.dictionary)
        self._first_tokens = np.searchsorted(self._starts, self._text_starts)

    def __len__(self) -> int:
        return len(self._words)

    def windows(self, width: int) -> np.ndarray:
        """Split each text's token indices into rows of ``width``, padded with a separator token."""
        return np.concatenate(
            [
                np.minimum(
                    np.arange(start, end, width)[:, None] + np.arange(width), end - 2
                )
                for start, end in pairwise(self._first_tokens)
            ]
        )

    def features(self, positions: np.ndarray) -> np.ndarray:
        """Return the feature indices of the tokens at ``positions``, along a new last axis."""
        return np.concatenate(
            [table[rows[positions]] for table, rows in self._lookups()], axis=-1
        )

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Sum each token's feature weights. Separator tokens can never be part of a secret."""
        scores = np.zeros((len(self), 2), np.float32)
        for table, rows in self._lookups():
            scores += sum(weights.take(column, axis=0) for column in table.T).take(
                rows, axis=0
            )
        scores[self._first_tokens[1:, None] - 1 - np.arange(_BORDER_WIDTH)] = (
            IMPOSSIBLE_SCORE
        )
        return scores

    def is_unusual(self) -> np.ndarray:
        """Return a mask of tokens that contain a credential cue, a digit or one of ``+/_-``."""
        attrs = self._traits
        return (attrs["cue"] | (attrs["classes"] & (DIGIT | JOINER) > 0))[self._words]

    def tags_of(
        self, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Convert disjoint spans, given as code point offsets within their texts, to BIO tags."""
        base = self._code_points(self._text_starts[text_idx])
        start_idx = np.searchsorted(
            self._code_points(self._ends), starts + base, "right"
        )
        end_idx = np.searchsorted(self._code_points(self._starts), ends + base)
        tags = np.full(len(self), OUTSIDE, np.int8)
        for start, end in zip(
            start_idx[start_idx < end_idx], end_idx[start_idx < end_idx]
        ):
            tags[start], tags[start + 1 : end] = BEGIN, INSIDE
        return tags

    def spans_of(self, tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Convert BIO tags to (text index, start, end) spans. This is the inverse of ``tags_of``."""
        starts = self._starts[tags == BEGIN]
        ends = self._ends[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
        text_idx = np.searchsorted(self._text_starts, starts, "right") - 1
        base = self._code_points(self._text_starts[text_idx])
        spans = (
            text_idx,
            self._code_points(starts) - base,
            self._code_points(ends) - base,
        )
        return zip(*(column.tolist() for column in spans))

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def _lookups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield small lookup tables of feature indices, each with every token's row index."""
        for offset, names in FEATURE_TEMPLATES.items():
            columns = [
                _hash_features(self._traits[name], f"{offset}{name}") for name in names
            ]
            yield np.column_stack(columns), np.roll(self._words, -offset)
        file_type_bits = np.repeat(self._file_kinds() << 7, np.diff(self._first_tokens))
        table = _hash_features(np.arange(8 << 7), "file")[:, None]
        yield table, file_type_bits | self._traits["classes"][self._words]

    def _file_kinds(self) -> np.ndarray:
        """Return three bit flags per text: assignment-heavy, number-heavy, and contains a cue."""
        attrs = self._traits
        n_tokens = np.diff(self._first_tokens)
        n_assignments, n_numbers, n_cues = (
            np.diff(
                np.searchsorted(np.flatnonzero(flag[self._words]), self._first_tokens)
            )
            for flag in (attrs["assigns"], attrs["classes"] & DIGIT > 0, attrs["cue"])
        )
        return (
            (30 * n_assignments > n_tokens)
            + 2 * (10 * n_numbers > n_tokens)
            + 4 * (n_cues > 0)
        )


def _classify(content: np.ndarray) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[0x80:], table[_BORDER] = FOREIGN, MARK
    for byte_class, chars in _CHARS_BY_CLASS.items():
        table[list(chars.encode())] = byte_class
    return np.frombuffer(content.tobytes().translate(table.tobytes()), np.uint8)


def _traits(vocab: pa.Array) -> dict[str, np.ndarray]:
    """Compute the context-independent attributes of each distinct token."""
    content = Ragged.of(vocab)
    starts = content.bounds[:-1]
    lengths = content.lengths
    classes = _classify(content.values)
    class_mask = np.bitwise_or.reduceat(classes, starts)
    length_bucket = np.searchsorted(_LENGTH_BUCKETS, lengths, "right")
    # Random strings switch between lowercase, uppercase and digits far more often than words do.
    transitions = np.diff(classes & (CAPITAL | DIGIT), prepend=np.uint8(0)) != 0
    transitions[starts] = False
    transition_bucket = 6 * np.add.reduceat(transitions, starts, dtype=int) // lengths
    leading = np.lib.stride_tricks.sliding_window_view(
        np.pad(content.values, (0, 8)), 8
    )[starts]
    prefix = (leading * (np.arange(8) < lengths[:, None])).view("<u8").ravel()
    return {
        "bias": np.zeros(len(vocab), int),
        "classes": class_mask,
        "shape": length_bucket << 7 | class_mask,
        "texture": length_bucket << 3 | transition_bucket,
        "prefix": np.where(lengths >= 12, prefix & 0xFFFFFF, 0),
        "word": np.where(lengths <= 8, prefix | 0x2020202020202020, 0),
        "cue": pc.match_substring_regex(vocab, f"(?i){CUE_PATTERN}").to_numpy(
            zero_copy_only=False
        ),
        "assigns": np.isin(prefix, list(b"=:")),
    }


def _hash_features(values: np.ndarray, template: str) -> np.ndarray:
    mixed = values.astype(np.uint64) * _HASH_MULTIPLIER + np.uint64(
        int.from_bytes(template.encode()[:8])
    )
    return ((mixed ^ mixed >> 29) * _HASH_MULTIPLIER >> 64 - FEATURE_BITS).astype(
        np.int32
    )
