"""Per-task logic for a training pass: evaluate the model on a shard, then train a local copy.

The model is softmax regression: a float32 matrix with one row of class weights per feature.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartsift.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Each task reports three serialized arrays. ``sizes`` and ``losses`` are ordered (validation,
# train). ``moves`` holds every model's parameter deltas, scaled by the number of training examples.
REPORT_SCHEMA = "sizes binary, losses binary, moves binary"
_REPORT_DTYPES = {"sizes": "<f8", "losses": "<f8", "moves": "<f4"}

_TRAIN_BATCH_SIZE = 32
_SCORING_BATCH_SIZE = 512
_INITIAL_ACCUMULATOR = 0.01


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive row segments of the given lengths. Empty segments sum to zero."""
    sums = np.zeros((len(lengths), values.shape[1]), values.dtype)
    starts = np.cumsum(lengths) - lengths
    sums[lengths > 0] = np.add.reduceat(values, starts[lengths > 0])
    return sums


def compute_class_log_probs(weights: np.ndarray, features: pa.ListArray) -> np.ndarray:
    """Compute each example's class log probabilities from its feature indices."""
    feature_indices = features.flatten().to_numpy()
    lengths = features.value_lengths().to_numpy()
    return log_softmax(segment_sum(weights.take(feature_indices, axis=0), lengths))


@dataclass(frozen=True)
class AdaGradOptimizer:
    """AdaGrad on class-weighted cross-entropy.

    Features from index ``first_noisy`` onward are mostly noise, so they use a lower learning rate.
    """

    learning_rate: float
    first_noisy: int
    noisy_rate: float

    def run_pass(
        self,
        models: np.ndarray,
        class_weights: np.ndarray,
        shard: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Train all ``models`` in one pass over the shard, each with its row of class weights."""
        updated_models = models.copy()
        accumulators = np.full(models.shape[:2], _INITIAL_ACCUMULATOR, np.float32)
        sizes = np.zeros(2)
        losses = np.zeros((len(models), 2))
        for batch in _slice_batches(shard, _SCORING_BATCH_SIZE):
            is_train = batch["is_train"].to_numpy(zero_copy_only=False)
            sizes += np.bincount(is_train, minlength=2)
            minibatches = list(
                _slice_batches([batch.filter(batch["is_train"])], _TRAIN_BATCH_SIZE)
            )
            for k, weights in enumerate(class_weights):
                losses[k] += np.bincount(
                    is_train, self._losses(models[k], batch), minlength=2
                )
                for minibatch in minibatches:
                    self._step(
                        updated_models[k],
                        accumulators[k],
                        weights / weights.mean(),
                        minibatch,
                    )
        yield _serialize_report(
            sizes, losses, (updated_models - models) * np.float32(sizes[1])
        )

    def _losses(self, parameters: np.ndarray, examples: pa.RecordBatch) -> np.ndarray:
        log_probs = compute_class_log_probs(parameters, examples["inputs"])
        return -log_probs[np.arange(len(log_probs)), examples["label"].to_numpy()]

    def _step(
        self,
        parameters: np.ndarray,
        accumulator: np.ndarray,
        class_weights: np.ndarray,
        examples: pa.RecordBatch,
    ) -> None:
        labels = examples["label"].to_numpy()
        features = examples["inputs"]
        errors = np.exp(compute_class_log_probs(parameters, features))
        errors[np.arange(len(labels)), labels] -= 1
        errors = (errors * class_weights[labels, None]).astype(np.float32)
        feature_indices = features.flatten().to_numpy()
        example_indices = features.value_parent_indices().to_numpy()
        active_features, counts = np.unique(feature_indices, return_counts=True)
        gradient = segment_sum(
            errors.take(
                example_indices[np.argsort(feature_indices, kind="stable")], axis=0
            ),
            counts,
        )
        accumulator[active_features] += np.square(gradient).sum(axis=1)
        rates = np.where(
            active_features < self.first_noisy, self.learning_rate, self.noisy_rate
        )
        parameters[active_features] -= (rates / np.sqrt(accumulator[active_features]))[
            :, None
        ] * gradient


def sum_reports(reports: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """Sum each column element-wise across reports. Return an empty list if there are none."""
    totals: list[np.ndarray] = []
    for report in _slice_batches(reports, 1):
        columns = [
            np.frombuffer(report[name][0], dtype)
            for name, dtype in _REPORT_DTYPES.items()
        ]
        totals = [total + column for total, column in zip(totals, columns)] or columns
    return totals


def merge_reports(reports: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the reports into a single report by summing them."""
    if totals := sum_reports(reports):
        yield _serialize_report(*totals)


def _serialize_report(*columns: np.ndarray) -> pa.RecordBatch:
    dtypes = _REPORT_DTYPES.values()
    serialized = [
        [values.astype(dtype).tobytes()] for values, dtype in zip(columns, dtypes)
    ]
    return pa.record_batch(serialized, names=list(_REPORT_DTYPES))


def _slice_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, batch_size):
            yield batch.slice(offset, batch_size)
