"""Text classifier that predicts what a marked context says about the patient."""

from collections.abc import Sequence
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from chartsift.models.descent import AdaGradOptimizer, compute_class_log_probs
from chartsift.models.features import N_CLAUSE_FEATURES, N_FEATURES, with_features
from chartsift.models.scoring import PREDICTION_SCHEMA, Scorer
from chartsift.models.training import Schedule, Training, compute_shard_count, train
from chartsift.operators.codes import N_CLASSES
from chartsift.sources.folders import Folder
from chartsift.sources.frames import collect_bounded, create_local_dataframe
from chartsift.sources.schemas import INT, TEXT, build_schema
from chartsift.sources.tables import Table

LEARNER = AdaGradOptimizer(
    learning_rate=0.2, first_noisy=N_CLAUSE_FEATURES, noisy_rate=0.03
)

# A saved classifier has one row per class, with its feature weights serialized as packed floats.
_MODEL_SCHEMA = build_schema(class_no=INT, class_name=TEXT, weights=BinaryType())
_WEIGHT_DTYPE = "<f4"


class Classifier(Scorer):
    """Softmax regression over hashed features, with a fixed-size 4 MB weight matrix."""

    def __init__(
        self, spark: SparkSession, weights: np.ndarray, class_names: Sequence[str]
    ):
        if weights.shape != (N_FEATURES, len(class_names)):
            raise ValueError(
                f"weights of shape {weights.shape} do not fit features and classes"
            )
        super().__init__(class_names)
        self.spark = spark
        self.weights = weights

    @cached_property
    def _shared_weights(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.weights)

    def predict(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        broadcast_weights = self._shared_weights

        @arrow_udf(PREDICTION_SCHEMA)
        def predict_class(features: pa.Array) -> pa.Array:
            log_probs = compute_class_log_probs(broadcast_weights.value, features)
            columns = log_probs.argmax(axis=1).astype(np.int32), np.exp(
                log_probs.max(axis=1)
            )
            return pa.StructArray.from_arrays(columns, PREDICTION_SCHEMA.names)

        return (
            with_features(df, text_col)
            .withColumn("verdict", predict_class("inputs"))
            .select(*df.columns, "verdict.*")
        )

    def save(self, path: str) -> None:
        """Save the weights and class names, overwriting any classifier at ``path``."""
        serialized_weights = (
            column.astype(_WEIGHT_DTYPE).tobytes() for column in self.weights.T
        )
        model_df = create_local_dataframe(
            self.spark,
            zip(count(), self.class_names, serialized_weights),
            _MODEL_SCHEMA,
        )
        Table(Folder(self.spark, path), _MODEL_SCHEMA).replace(model_df.coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        model_df = Table(Folder(spark, path), _MODEL_SCHEMA).read()
        rows = sorted(collect_bounded(model_df, "classes", N_CLASSES))
        if not rows:
            raise FileNotFoundError(f"no classifier has been saved in {path}")
        weights = np.stack(
            [np.frombuffer(row.weights, _WEIGHT_DTYPE) for row in rows], axis=1
        )
        return cls(spark, weights, [row.class_name for row in rows])


def train_classifiers(
    train_df: DataFrame,
    validation_df: DataFrame,
    n_train: int,
    configs: Sequence[Schedule],
) -> list[Training]:
    """Train one model per config on rows of ``example_id``, ``example_text`` and ``label``."""
    return train(
        LEARNER,
        np.zeros((N_FEATURES, N_CLASSES), np.float32),
        with_features(train_df, "example_text"),
        with_features(validation_df, "example_text"),
        configs,
        compute_shard_count(n_train),
    )
