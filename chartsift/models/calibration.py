"""Calibrate model scores to the probability that a reviewer confirms the prediction."""

import math
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, get, lit

from chartsift.functions.columns import complex_literal
from chartsift.operators.annotations import get_latest_annotations
from chartsift.operators.codes import CodeLists
from chartsift.operators.facets import SCORED_FILTER
from chartsift.operators.lookups import salted_join
from chartsift.sources.folders import Folder
from chartsift.sources.frames import collect_bounded, create_local_dataframe
from chartsift.sources.schemas import DOUBLE, build_schema
from chartsift.sources.tables import Table

_CALIBRATION_STEPS = build_schema(from_probability=DOUBLE, calibrated=DOUBLE)


def join_scores_with_reviews(
    mentions: DataFrame, saves: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return each instance's distinct scores with ``affirmed``, which is null if unreviewed."""
    scores = (
        SCORED_FILTER.apply(mentions).select("instance_id", "probability").distinct()
    )
    reviews = get_latest_annotations(saves, codes).select("instance_id", "affirmed")
    return salted_join(scores, reviews, "instance_id", "left", keys_from=mentions)


@dataclass(frozen=True)
class Calibration:
    """An increasing step function, stored as (start probability, calibrated value) pairs."""

    steps: list[tuple[float, float]]

    @classmethod
    def fit(cls, scores: DataFrame) -> "Calibration":
        """Fit an isotonic regression of ``affirmed`` on ``probability`` using the reviewed rows.

        Spark pools adjacent points within each range partition, so only the steps are collected.
        """
        points = (
            scores.filter("affirmed IS NOT NULL")
            .groupBy("probability")
            .agg(avg("affirmed").alias("label"), count("*").alias("weight"))
        )
        model = IsotonicRegression(featuresCol="probability", weightCol="weight").fit(
            points
        )
        breakpoints = zip(
            model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
        )
        return cls(
            [next(group) for _, group in groupby(breakpoints, key=itemgetter(1))]
        )

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add ``calibrated``, null if there are no steps. Scores below the first step use its value."""
        if len(self.steps) < 2:
            bucketed = scores.withColumn("step_no", lit(0))
        else:
            splits = [-math.inf, *(start for start, _ in self.steps[1:]), math.inf]
            bucketizer = Bucketizer(
                splits=splits, inputCol="probability", outputCol="step_no"
            )
            bucketed = bucketizer.setHandleInvalid("keep").transform(scores)
        values = complex_literal([value for _, value in self.steps], "array<double>")
        calibrated = get(values, col("step_no").cast("int"))
        return bucketed.withColumn("calibrated", calibrated).drop("step_no")

    def save(self, spark: SparkSession, path: str) -> None:
        Table(Folder(spark, path), _CALIBRATION_STEPS).replace(
            create_local_dataframe(spark, self.steps, _CALIBRATION_STEPS)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        table = Table(Folder(spark, path), _CALIBRATION_STEPS)
        if not table.paths():
            raise FileNotFoundError(f"no calibration has been saved in {path}")
        return cls(
            sorted(map(tuple, collect_bounded(table.read(), "calibration steps")))
        )
