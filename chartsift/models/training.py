"""Data-parallel training with class weights and early stopping.

Spark ML supports neither early stopping on validation loss nor keeping the best epoch's model, so
this module implements its own training loop using iterative parameter mixing (McDonald, Hall and
Mann, 2010): in each epoch, every shard trains a local copy of the model for one pass, and the
copies are averaged. Only parameters are transferred, and their size does not depend on the data.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from chartsift.models.descent import (
    REPORT_SCHEMA,
    AdaGradOptimizer,
    merge_reports,
    sum_reports,
)

log = logging.getLogger(__name__)

MIN_SHARD_EXAMPLES = 800
MAX_SHARD_EXAMPLES = 200_000
REPORTS_PER_MERGE = 16


@dataclass(frozen=True)
class Schedule:
    """Hyperparameters. Training stops after ``patience`` epochs without a lower validation loss."""

    class_weights: tuple[float, ...]
    patience: int
    max_epochs: int = 50


# Weights of classes 0 to 7 for the initial model and for the final model that the batch job loads.
INITIAL_CONFIG = Schedule(class_weights=(1, 6, 4, 4, 4, 3, 4, 3), patience=3)
FINAL_CONFIG = Schedule(class_weights=(1, 6, 6, 6, 4, 2, 2, 2), patience=5)


@dataclass
class Training:
    """One model's training state: unweighted mean losses per epoch and the best parameters."""

    schedule: Schedule
    current: np.ndarray
    best: np.ndarray
    best_epoch: int = 0
    train_losses: list[float] = field(default_factory=list)
    valid_losses: list[float] = field(default_factory=list)

    def record(self, train_loss: float, valid_loss: float) -> None:
        """Record an epoch's losses for the ``current`` parameters and track the best epoch."""
        if valid_loss < min(self.valid_losses, default=math.inf):
            self.best, self.best_epoch = self.current, len(self.valid_losses) + 1
        self.train_losses.append(train_loss)
        self.valid_losses.append(valid_loss)
        log.info(
            "epoch %d: train loss %.4f, valid %.4f",
            self.n_epochs,
            train_loss,
            valid_loss,
        )

    @property
    def n_epochs(self) -> int:
        return len(self.valid_losses)

    @property
    def is_over(self) -> bool:
        patience_exhausted = self.n_epochs - self.best_epoch >= self.schedule.patience
        return patience_exhausted or self.n_epochs >= self.schedule.max_epochs


def compute_shard_count(n_train: int) -> int:
    """Return the number of training shards. It depends only on the data, so the model does too.

    Parameter averaging is less effective on small shards, so shard size grows with shard count.
    """
    balanced_count = math.sqrt(n_train / MIN_SHARD_EXAMPLES)
    return math.ceil(max(1, balanced_count, n_train / MAX_SHARD_EXAMPLES))


def train(
    optimizer: AdaGradOptimizer,
    start: np.ndarray,
    train_df: DataFrame,
    valid_df: DataFrame,
    configs: Sequence[Schedule],
    n_shards: int,
) -> list[Training]:
    """Train one model per config, sharing each pass over the examples between all models.

    The inputs need ``example_id``, ``label`` and ``inputs``; labels without a weight are dropped.
    Each pass evaluates the previous epoch's model while training the next, so an epoch is one job.
    """
    columns = "example_id", "label", "inputs"
    shards = (
        train_df.select(*columns, lit(True).alias("is_train"))
        .union(valid_df.select(*columns, lit(False).alias("is_train")))
        .filter(col("label").between(0, len(configs[0].class_weights) - 1))
        .withColumn("lot", xxhash64("example_id"))
        .repartition(n_shards, "lot")
        .sortWithinPartitions("lot", "is_train", "label", "inputs")
        .select("label", "inputs", "is_train")
        .persist()
    )
    runs = [Training(config, start, start) for config in configs]
    try:
        _run_epoch(optimizer, shards, n_shards, runs, is_first=True)
        while active_runs := [run for run in runs if not run.is_over]:
            _run_epoch(optimizer, shards, n_shards, active_runs, is_first=False)
    finally:
        shards.unpersist()
    return runs


def _run_epoch(
    optimizer: AdaGradOptimizer,
    shards: DataFrame,
    n_shards: int,
    active_runs: list[Training],
    is_first: bool,
) -> None:
    class_weights = np.array([run.schedule.class_weights for run in active_runs], float)
    sc = shards.sparkSession.sparkContext
    broadcast_params = sc.broadcast(np.stack([run.current for run in active_runs]))
    try:
        reports = shards.mapInArrow(
            lambda shard: optimizer.run_pass(
                broadcast_params.value, class_weights, shard
            ),
            REPORT_SCHEMA,
        )
        while n_shards > REPORTS_PER_MERGE:
            n_shards = math.ceil(n_shards / REPORTS_PER_MERGE)
            reports = reports.repartition(n_shards).mapInArrow(
                merge_reports, REPORT_SCHEMA
            )
        totals = sum_reports(reports.toArrow().to_batches())
    finally:
        broadcast_params.destroy()
    # Spark runs no tasks when there are no examples, so default to zero totals.
    sizes, losses, deltas = totals or (
        np.zeros(2),
        np.zeros(2 * len(active_runs)),
        None,
    )
    mean_losses = losses.reshape(-1, 2) / np.maximum(sizes, 1)
    for k, run in enumerate(active_runs):
        if not is_first:
            valid_loss, train_loss = mean_losses[k].tolist()
            run.record(train_loss, valid_loss)
        if sizes[1]:
            delta = deltas.reshape(len(active_runs), *run.current.shape)[k]
            run.current = run.current + delta / np.float32(sizes[1])
