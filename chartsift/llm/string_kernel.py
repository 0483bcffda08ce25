"""A support vector machine (SVM) for words, using a subsequence kernel and Nyström landmarks.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002). It measures
similarity by shared subsequences, whose weights decay with each skipped character. This makes it
robust to spellings with an inserted or doubled letter.

The SVM is trained in the span of a few hundred landmark words. Its decision function is a weighted
sum of kernels with the landmarks, which reduces to one weight per subsequence, so the cost of
scoring a word is independent of the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from chartsift.llm.batches import Ragged

SUBSEQUENCE_LENGTHS = 3, 4
MAX_SKIPPED = 2
SKIP_DECAY = 0.7
KEY_BITS = 22

# Offsets of a subsequence's characters, relative to its first character.
_OFFSET_PATTERNS = [
    (0, *offsets)
    for length in SUBSEQUENCE_LENGTHS
    for offsets in combinations(range(1, length + MAX_SKIPPED), length - 1)
]
_HASH_MULTIPLIER = np.uint32(2654435761)
_DECAYS = (SKIP_DECAY ** np.arange(MAX_SKIPPED + 1)).astype(np.float32)
_WORDS_PER_BATCH = 2048


@dataclass(frozen=True)
class WordMachine:
    """A trained SVM, stored as the weights of the subsequences that occur in its landmarks."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        words: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> "WordMachine":
        """Train on words labelled +1 or -1, with a per-sample cost for margin violations."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_kernel_matrix(landmarks, landmarks)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = compute_kernel_matrix(words, landmarks) @ whitening
        *coefs, bias = _minimise_squared_hinge(features, labels, costs)
        key_weights = np.zeros(1 << KEY_BITS, np.float32)
        for landmark_coef, (keys, weights) in zip(
            whitening @ coefs, _vectors(landmarks)
        ):
            key_weights[keys] += landmark_coef * weights
        return cls(
            np.flatnonzero(key_weights), key_weights[key_weights != 0], float(bias)
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        margins = np.full(len(words), self.bias, np.float32)
        for rows, keys, weights in _embed(words):
            margins[rows] += np.add.reduceat(
                self._table[keys.values] * weights, keys.bounds[:-1]
            )
        return margins

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << KEY_BITS, np.float32)
        table[self.keys] = self.weights
        return table


def compute_kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the normalised kernel between every word and every landmark."""
    vectors = _vectors(landmarks)
    landmark_keys = np.unique(
        np.concatenate([np.zeros(0, np.uint32), *(keys for keys, _ in vectors)])
    )
    key_to_row = np.full(1 << KEY_BITS, len(landmark_keys), np.int32)
    key_to_row[landmark_keys] = np.arange(len(landmark_keys))
    table = np.zeros((len(landmark_keys) + 1, len(landmarks)), np.float32)
    for column, (keys, weights) in enumerate(vectors):
        table[key_to_row[keys], column] = weights
    products = [weights @ table[key_to_row[keys]] for keys, weights in _vectors(words)]
    return np.array(products, float).reshape(len(words), len(landmarks))


def _vectors(words: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    vectors = [(np.zeros(0, np.uint32), np.zeros(0, np.float32))] * len(words)
    for rows, keys, weights in _embed(words):
        for row, vector in zip(rows, zip(keys, Ragged(weights, keys.bounds))):
            vectors[row] = vector
    return vectors


def _embed(words: Sequence[str]) -> Iterator[tuple[np.ndarray, Ragged, np.ndarray]]:
    """Yield row indices, subsequence hashes and L2-normalised weights for each batch of words."""
    words = np.asarray(words, object)
    lengths = np.fromiter(map(len, words), int, len(words))
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        for rows in np.split(
            indices, range(_WORDS_PER_BATCH, len(indices), _WORDS_PER_BATCH)
        ):
            code_points = (
                words[rows].astype(f"U{length}").view(np.uint32).reshape(len(rows), -1)
            )
            # Pad with a space on each side so that subsequences capture word boundaries.
            hashes = np.sort(
                _hash_subsequences(
                    np.pad(code_points.T, [(1, 1), (0, 0)], constant_values=32)
                )
            )
            is_first = np.ones(hashes.shape, bool)
            is_first[:, 1:] = (hashes[:, 1:] ^ hashes[:, :-1]) >> 8 != 0
            run_starts = np.flatnonzero(is_first)
            n_keys = is_first.sum(axis=1)
            keys = Ragged(
                hashes.ravel()[run_starts] >> 8, np.append(0, np.cumsum(n_keys))
            )
            weights = np.add.reduceat(_DECAYS[hashes.ravel() & 0xFF], run_starts)
            norms = np.sqrt(np.add.reduceat(weights**2, keys.bounds[:-1]))
            yield rows, keys, weights / np.repeat(norms, n_keys)


def _hash_subsequences(code_points: np.ndarray) -> np.ndarray:
    """Return a row of subsequence keys per word (input column), with skip counts in the low byte."""
    hashes = []
    for pattern in (
        pattern for pattern in _OFFSET_PATTERNS if pattern[-1] < len(code_points)
    ):
        n_starts = len(code_points) - pattern[-1]
        state = np.uint32(len(pattern))
        for offset in pattern:
            state = (
                state ^ state >> 15 ^ code_points[offset : offset + n_starts]
            ) * _HASH_MULTIPLIER
        hashes.append(state >> 32 - KEY_BITS << 8 | pattern[-1] + 1 - len(pattern))
    return np.ascontiguousarray(np.vstack(hashes).T)


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
):
    """Solve the primal linear SVM by Newton's method, returning the weights followed by the bias.

    The bias is regularised towards -1, so words unlike any training example classify as negative.
    """
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    )
    weights = prior = np.append(np.zeros(features.shape[1]), -1.0)

    def loss(candidate: np.ndarray) -> float:
        return ((candidate - prior) ** 2).sum() + costs @ np.maximum(
            1 - signed_features @ candidate, 0
        ) ** 2

    while True:
        is_active = signed_features @ weights < 1
        scaled = signed_features[is_active] * np.sqrt(costs[is_active, None])
        hessian = np.eye(len(prior)) + scaled.T @ scaled
        step = (
            np.linalg.solve(
                hessian, prior + costs[is_active] @ signed_features[is_active]
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(next_weights) >= loss(weights) * (1 - 1e-4):
            return weights
        weights = next_weights
