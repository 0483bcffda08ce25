"""Training jobs: fit models on labelled examples, save them, and report evaluation metrics."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartsift.models.classifier import Classifier, train_classifiers
from chartsift.models.scoring import Scorer
from chartsift.models.training import INITIAL_CONFIG, Schedule, Training
from chartsift.operators.codes import N_CLASSES, CodeLists
from chartsift.operators.examples import (
    DEVELOP,
    HOLDOUT,
    TEST,
    TRAIN,
    USABLE,
    VALID,
    DatasetSplit,
    label_examples,
    split_examples,
    filter_usable_examples,
)
from chartsift.operators.quality import (
    compute_class_counts,
    build_classification_report,
    f1_score,
)
from chartsift.sources.csv_files import read_csv
from chartsift.sources.folders import Folder
from chartsift.sources.frames import (
    collect_bounded,
    observe_row_count,
    create_local_dataframe,
)
from chartsift.sources.schemas import (
    ADJUDICATIONS,
    DOUBLE,
    FLAG,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from chartsift.sources.tables import Table
from chartsift.sources.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

EXAMPLES = build_schema(example_id=LONG, example_text=TEXT, label=INT)
HISTORY = build_schema(
    round_no=INT,
    n_train=LONG,
    n_valid=LONG,
    train_loss=DOUBLE,
    valid_loss=DOUBLE,
    is_best=FLAG,
)


def log_quality(title: str, predictions: DataFrame) -> None:
    """Log precision, recall, F1 and support per class, with accuracy and averages."""
    lines = [f"{title}\n{'':>14} precision    recall        f1   support"]
    for name, *scores, support in collect_bounded(
        build_classification_report(predictions), "report rows"
    ):
        formatted_scores = "".join(
            " " * 10 if score is None else f"{score:10.3f}" for score in scores
        )
        lines.append(f"{name:>14}{formatted_scores}{support:10d}")
    log.info("\n".join(lines))


def evaluate(scorer: Scorer, examples: DataFrame, title: str) -> DataFrame:
    """Return each example's label and prediction, and log a classification report under ``title``."""
    predictions = scorer.predict(examples, "example_text")
    results = checkpoint_dataframe(
        predictions.select("example_id", "label", "predicted", "probability")
    )
    log_quality(title, results)
    return results


class Trainer:
    """Trains classifiers on the development set of ``adjudications``, which is split only once."""

    def __init__(self, adjudications: DataFrame, codes: CodeLists):
        self.spark = adjudications.sparkSession
        self.labelled = label_examples(adjudications, codes)
        self.codes = codes

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str, codes: CodeLists) -> "Trainer":
        """Load the development and holdout examples from CSV files with headers."""
        return cls(read_csv(spark, path, ADJUDICATIONS), codes)

    @cached_property
    def split(self) -> DatasetSplit:
        return split_examples(filter_usable_examples(self.labelled, DEVELOP))

    def holdout(self) -> DataFrame:
        return filter_usable_examples(self.labelled, HOLDOUT)

    def set_aside(self, folder: Folder) -> DataFrame:
        """Quarantine examples with missing text or an unknown label so they can be corrected."""
        unusable, observation = observe_row_count(
            self.labelled.filter(col("status") != USABLE)
        )
        stored = Table(folder, unusable.schema).replace(unusable)
        log.info("%d examples set aside in %s", observation.get["n"], folder.path)
        return stored

    def train(self, config: Schedule, model_dir: str) -> DataFrame:
        """Train, overwrite ``model_dir`` with the best epoch's model, and return the loss history."""
        (run,) = self._fit([config])
        self._classifier(run).save(model_dir)
        return self._history(run)

    def retrain(
        self, extra_examples: DataFrame, config: Schedule, folder: Folder
    ) -> tuple[str, int]:
        """Train on the train split plus ``extra_examples``, saving the combined set in ``folder``.

        Returns the saved classifier's path and the number of examples added.
        """
        combined, observation = observe_row_count(
            self.split.part(TRAIN).unionByName(extra_examples)
        )
        stored = Table(folder / "training_set", EXAMPLES).replace(combined)
        n_train = observation.get["n"]
        (run,) = train_classifiers(stored, self.split.part(VALID), n_train, [config])
        model_dir = (folder / "model").path
        self._classifier(run).save(model_dir)
        return model_dir, n_train - self.split.sizes[TRAIN]

    def compare_weightings(
        self,
        weightings: Mapping[str, Sequence[float]],
        config: Schedule = INITIAL_CONFIG,
    ) -> DataFrame:
        """Return test counts and F1 per weighting and class. All models train in the same Spark jobs."""
        configs = [replace(config, class_weights=tuple(w)) for w in weightings.values()]
        predictions = (
            self._classifier(run)
            .predict(self.split.part(TEST), "example_text")
            .select(lit(name).alias("weighting"), "label", "predicted")
            for name, run in zip(weightings, self._fit(configs))
        )
        counts = compute_class_counts(reduce(DataFrame.union, predictions), "weighting")
        grid = product(weightings, range(N_CLASSES))
        return (
            create_local_dataframe(
                self.spark, grid, build_schema(weighting=TEXT, label=INT)
            )
            .join(counts, ["weighting", "label"], "left")
            .fillna(0)
            .withColumn("f1_score", f1_score())
        )

    def _fit(self, configs: Sequence[Schedule]) -> list[Training]:
        splits = self.split.part(TRAIN), self.split.part(VALID)
        return train_classifiers(*splits, self.split.sizes[TRAIN], configs)

    def _classifier(self, run: Training) -> Classifier:
        return Classifier(self.spark, run.best, self.codes.model_class_names())

    def _history(self, run: Training) -> DataFrame:
        sizes = self.split.sizes[TRAIN], self.split.sizes[VALID]
        epochs = [
            (epoch, *sizes, *losses, epoch == run.best_epoch)
            for epoch, losses in enumerate(zip(run.train_losses, run.valid_losses), 1)
        ]
        return create_local_dataframe(self.spark, epochs, HISTORY)
