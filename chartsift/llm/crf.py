"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
IMPOSSIBLE_SCORE = -1e6

_EPOCHS, _LEARNING_RATE, _SHRINKAGE = 60, 0.5, 0.2


@dataclass(frozen=True)
class ChainModel:
    """Per-feature BEGIN and INSIDE weights, relative to OUTSIDE, and tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, tags: np.ndarray, n_features: int
    ) -> "ChainModel":
        """Maximise the L2-regularised likelihood of equal-length tagged sequences with AdaGrad.

        ``tags`` has shape (sequences, tokens), and ``features`` holds each token's feature IDs.
        """
        feature_ids, features = np.unique(
            features.transpose(2, 1, 0), return_inverse=True
        )
        observed = np.eye(3)[tags.T]
        observed_transitions = np.einsum("tcp,tcq->pq", observed[:-1], observed[1:])
        weights = np.zeros((len(feature_ids), 2))
        transitions = np.zeros((3, 3))
        transitions[OUTSIDE, INSIDE] = IMPOSSIBLE_SCORE
        accumulators = np.ones_like(weights), np.ones_like(transitions)
        for _ in range(_EPOCHS if len(tags) else 0):
            emissions = _insert_outside_tag(
                sum(weights.take(column, axis=0) for column in features)
            )
            expected, expected_transitions = compute_posteriors(emissions, transitions)
            residuals = np.ascontiguousarray((observed - expected).reshape(-1, 3).T[1:])
            gradient = -_SHRINKAGE * weights
            for column in features:
                gradient += np.transpose(
                    [
                        np.bincount(column.ravel(), r, len(feature_ids))
                        for r in residuals
                    ]
                )
            gradients = gradient, observed_transitions - expected_transitions
            for params, gradient, accumulator in zip(
                (weights, transitions), gradients, accumulators
            ):
                accumulator *= 0.9
                accumulator += gradient**2 + 0.1
                params += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        all_weights = np.zeros((n_features, 2), np.float32)
        all_weights[feature_ids] = weights
        return cls(all_weights, transitions)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the best tags for the BEGIN and INSIDE scores, assuming OUTSIDE at both ends.

        Equivalent to running Viterbi on the full sequence, but only decodes spans that could score
        higher than tagging every token OUTSIDE.
        """
        candidates = np.flatnonzero(self._may_leave_outside(emissions))
        span_starts = np.flatnonzero(np.diff(candidates, prepend=-2) > 1)
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[candidates] = viterbi(
            _insert_outside_tag(emissions[candidates]), self.transitions, span_starts
        )
        return tags

    def _may_leave_outside(self, emissions: np.ndarray) -> np.ndarray:
        """Flag tokens in any span whose score gain over OUTSIDE has a positive upper bound."""
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        begin, inside = emissions.T
        gain = np.maximum(
            begin + relative_transitions[:, BEGIN].max(),
            inside + relative_transitions[:, INSIDE].max(),
        )
        prefix_sums = np.append(0, np.cumsum(gain, dtype=float))
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        best_gain = suffix_max - np.minimum.accumulate(prefix_sums[:-1])
        return best_gain + relative_transitions[BEGIN:, OUTSIDE].max() > 0


def compute_posteriors(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts with the forward-backward algorithm.

    ``emissions`` has shape (tokens, sequences, tags).
    """
    node_potentials = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    edge_potentials = np.exp(transitions)
    forward = node_potentials.copy()
    backward = np.ones_like(node_potentials)
    for t in range(len(node_potentials)):
        if t:
            forward[t] *= forward[t - 1] @ edge_potentials
        scale = forward[t] @ np.ones((3, 1))
        forward[t] /= scale
        node_potentials[t] /= scale
    expected_transitions = np.zeros((3, 3))
    for t in range(len(node_potentials) - 1, 0, -1):
        weighted_backward = node_potentials[t] * backward[t]
        backward[t - 1] = weighted_backward @ edge_potentials.T
        expected_transitions += forward[t - 1].T @ weighted_backward * edge_potentials
    return forward * backward, expected_transitions


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Decode concatenated sequences beginning at ``starts``, each bounded by OUTSIDE tags."""
    lengths = np.diff(starts, append=len(emissions))
    scores = emissions.astype(float)
    backpointers = np.zeros(emissions.shape, np.int8)
    scores[starts] += transitions[OUTSIDE]
    by_length = np.argsort(-lengths)
    n_active = np.searchsorted(
        -lengths[by_length], -np.arange(1, lengths.max(initial=0))
    )
    positions_by_step = [
        starts[by_length[:n]] + step for step, n in enumerate(n_active, start=1)
    ]
    for positions in positions_by_step:
        candidate_scores = scores[positions - 1, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(axis=1)
        scores[positions] += candidate_scores.max(axis=1)
    tags = np.zeros(len(emissions), np.int8)
    last_positions = starts + lengths - 1
    tags[last_positions] = (scores[last_positions] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for positions in reversed(positions_by_step):
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags


def _insert_outside_tag(scores: np.ndarray) -> np.ndarray:
    return np.insert(scores, OUTSIDE, 0, axis=-1)
