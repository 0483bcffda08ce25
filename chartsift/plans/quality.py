"""Queries that evaluate stored predictions against reviewer annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from chartsift.models.calibration import Calibration, join_scores_with_reviews
from chartsift.operators import quality
from chartsift.sources.stores import Source
from chartsift.sources.workspace import new_work_folder
from chartsift.warehouse import Warehouse


def classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages."""
    return quality.build_classification_report(
        _load_evaluation_cases(Warehouse(spark, source))
    )


def confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the confusion matrix of annotated versus predicted classes."""
    return quality.build_confusion_matrix(
        _load_evaluation_cases(Warehouse(spark, source))
    )


def _load_evaluation_cases(warehouse: Warehouse) -> DataFrame:
    return quality.build_evaluation_cases(
        warehouse["mentions"], warehouse["instance_saves"], warehouse.codes()
    )


def term_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Compute review coverage and precision per term and prediction."""
    warehouse = Warehouse(spark, source)
    return quality.compute_term_precision(
        warehouse["mentions"], warehouse["instance_saves"], warehouse.codes()
    )


def threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cohort size and agreement with patient assessments per probability threshold."""
    warehouse = Warehouse(spark, source)
    return quality.sweep_thresholds(
        warehouse["mentions"], warehouse["patient_saves"], warehouse.codes()
    )


def exclusion_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find (term, next word) pairs mostly predicted irrelevant, as candidate exclusion rules."""
    return quality.find_exclusion_candidates(Warehouse(spark, source)["mentions"])


def calibrate_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a probability calibration on review outcomes and apply it to every scored instance."""
    warehouse = Warehouse(spark, source)
    scores = join_scores_with_reviews(
        warehouse["mentions"], warehouse["instance_saves"], warehouse.codes()
    )
    calibration = Calibration.fit(scores)
    calibration.save(spark, new_work_folder(spark, "calibration").path)
    return calibration.apply(scores).select(
        "instance_id",
        "probability",
        isnotnull("affirmed").alias("reviewed"),
        "calibrated",
    )
