"""Validation and deduplication of save requests for instance annotations and patient assessments.

Requests arrive unvalidated and may be late or duplicated. Rows with the same ``save_id`` are one
request, and requests are ordered by ``saved_at``, then ``save_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from chartsift.operators.codes import CodeLists
from chartsift.operators.lookups import salted_join
from chartsift.operators.picking import first_per_key, last_per_key

SAVE_ORDER = ("saved_at", "save_id")
STORED = "stored"


def instance_validation_error(codes: CodeLists) -> Column:
    """Return the error code for a request from the instance form, or null if it is valid."""
    return (
        when(isnull("instance_id"), "no_instance")
        .when(~codes.is_listed("annotation", "annotated_prediction"), "bad_choice")
        .when(isnull("affirmed") | ~col("affirmed").isin(0, 1), "bad_affirmed")
    )


def patient_validation_error(codes: CodeLists) -> Column:
    """Return the error code for a request from the patient form, or null if it is valid."""
    is_valid_assessment = codes.is_listed("assessment", "assessment")
    return when(isnull("patient_id"), "no_patient").when(
        ~is_valid_assessment, "bad_assessment"
    )


def filter_valid_instance_saves(saves: DataFrame, codes: CodeLists) -> DataFrame:
    return saves.filter(isnull(instance_validation_error(codes)))


def filter_valid_patient_saves(saves: DataFrame, codes: CodeLists) -> DataFrame:
    return saves.filter(isnull(patient_validation_error(codes)))


def find_invalid_saves(saves: DataFrame, validation_error: Column) -> DataFrame:
    """Return the distinct invalid requests, with ``validation_error`` as their ``outcome``."""
    return (
        saves.withColumn("outcome", validation_error)
        .filter(isnotnull("outcome"))
        .distinct()
    )


def get_latest_annotations(saves: DataFrame, codes: CodeLists) -> DataFrame:
    """Return the latest valid ``save_id``, ``annotated_class`` and ``affirmed`` per instance."""
    annotated_class = codes.class_no("annotation", "annotated_prediction").alias(
        "annotated_class"
    )
    valid_saves = filter_valid_instance_saves(saves, codes)
    annotations = valid_saves.select(
        "instance_id", *SAVE_ORDER, annotated_class, "affirmed"
    )
    return last_per_key(annotations, "instance_id", SAVE_ORDER).drop("saved_at")


def get_latest_assessments(saves: DataFrame, codes: CodeLists) -> DataFrame:
    """Return each patient's latest valid ``assessment`` and its timestamp, ``assessed_at``."""
    return (
        filter_valid_patient_saves(saves, codes)
        .groupBy("patient_id")
        .agg(
            max_by("assessment", struct(*SAVE_ORDER)).alias("assessment"),
            F.max("saved_at").alias("assessed_at"),
        )
    )


def get_reviewed_instances(saves: DataFrame, codes: CodeLists) -> DataFrame:
    return filter_valid_instance_saves(saves, codes).select("instance_id").distinct()


def get_reviewed_patients(saves: DataFrame, codes: CodeLists) -> DataFrame:
    return filter_valid_patient_saves(saves, codes).select("patient_id").distinct()


def resolve_insert_outcomes(
    saves: DataFrame, stored_saves: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return each distinct request with its insert ``outcome`` for a table keyed by instance.

    A request in ``stored_saves`` takes precedence; otherwise the earliest valid one is accepted.
    """
    columns = "instance_id", *SAVE_ORDER
    candidates = stored_saves.select(*columns, lit(False).alias("is_new")).unionByName(
        filter_valid_instance_saves(saves, codes).select(
            *columns, lit(True).alias("is_new")
        )
    )
    accepted = first_per_key(candidates, "instance_id", ["is_new", *SAVE_ORDER])
    outcome = coalesce(
        instance_validation_error(codes), "granted", lit("already_saved")
    )
    return (
        saves.distinct()
        .join(
            accepted.select("save_id", lit(STORED).alias("granted")), "save_id", "left"
        )
        .select(*saves.columns, outcome.alias("outcome"))
    )


def join_annotations_to_assessments(
    instance_saves: DataFrame, patient_saves: DataFrame, codes: CodeLists
) -> DataFrame:
    """Full outer join each instance's first annotation to the assessments linked to it."""
    annotations = (
        first_per_key(
            filter_valid_instance_saves(instance_saves, codes),
            "instance_id",
            SAVE_ORDER,
        )
        .withColumnRenamed("save_id", "instance_save_id")
        .drop("saved_at")
    )
    assessments = (
        filter_valid_patient_saves(patient_saves, codes)
        .withColumnRenamed("save_id", "patient_save_id")
        .drop("saved_at")
    )
    # A full outer join cannot be salted, so union a salted left join with an anti join.
    joined = salted_join(
        assessments.distinct(), annotations, "instance_id", "left", assessments
    )
    assessed_ids = assessments.select("instance_id").distinct()
    unmatched_annotations = annotations.join(assessed_ids, "instance_id", "left_anti")
    return joined.unionByName(unmatched_annotations, allowMissingColumns=True)
