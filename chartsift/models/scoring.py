"""Common text classifier interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, get, isnotnull

from chartsift.functions.columns import complex_literal
from chartsift.functions.markers import upper_case_markers
from chartsift.sources.schemas import DOUBLE, INT, build_schema

PREDICTION_SCHEMA = build_schema(predicted=INT, probability=DOUBLE)


class Scorer(ABC):
    """Classifies texts on Spark executors. Each prediction depends only on its own input text."""

    def __init__(self, class_names: Sequence[str]):
        self.class_names = list(class_names)

    @abstractmethod
    def predict(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Add ``predicted``, the index of the most likely class, and its ``probability``."""

    def score(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Like :meth:`predict`, but return the class name as ``prediction`` instead of its index."""
        prediction = get(
            complex_literal(self.class_names, "array<string>"), "predicted"
        )
        scored = self.predict(df, text_col)
        return scored.select(*df.columns, prediction.alias("prediction"), "probability")


def rescore_snippets(mentions: DataFrame, scorer: Scorer) -> DataFrame:
    """Rescore each distinct (instance, snippet, prediction) and compare old and new predictions."""
    snippets = mentions.filter(isnotnull("snippet")).select(
        "instance_id", "snippet", col("prediction").alias("old_prediction")
    )
    return scorer.score(snippets.distinct(), upper_case_markers("snippet")).select(
        *snippets.columns,
        col("prediction").alias("new_prediction"),
        col("probability").alias("new_probability"),
        (~equal_null("prediction", "old_prediction")).alias("changed"),
    )
