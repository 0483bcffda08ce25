"""Queries that save, export and compare reviewer annotations."""

from pyspark.sql import DataFrame, SparkSession

from chartsift.jobs import review_files
from chartsift.jobs.review_store import AnnotationTables
from chartsift.operators import agreement
from chartsift.sources.stores import Source
from chartsift.sources.workspace import new_work_folder
from chartsift.warehouse import Warehouse


def save_instance_annotations(spark: SparkSession, source: Source) -> DataFrame:
    """Store the first valid save request per instance and return the outcome of every request."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "annotations")
    return AnnotationTables(work_dir).insert_instances(
        warehouse["instance_saves"], warehouse.codes()
    )


def save_patient_annotations(spark: SparkSession, source: Source) -> DataFrame:
    """Append all valid patient-level assessments and return the patient annotation table."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "annotations")
    return AnnotationTables(work_dir).append_patients(
        warehouse["patient_saves"], warehouse.codes()
    )


def export_annotations(spark: SparkSession, source: Source) -> DataFrame:
    """Export instance annotations and their resulting assessments to CSV, then read them back."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "export")
    return review_files.export_annotations(
        warehouse["instance_saves"],
        warehouse["patient_saves"],
        warehouse.codes(),
        work_dir.path,
    )


def annotator_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute agreement for each pair of annotators on the instances both annotated."""
    warehouse = Warehouse(spark, source)
    return agreement.compute_pairwise_agreement(
        agreement.votes(warehouse["instance_saves"], warehouse.codes())
    )


def annotator_consensus(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each instance's consensus class, weighting votes by annotator agreement rate."""
    warehouse = Warehouse(spark, source)
    return agreement.compute_consensus(
        agreement.votes(warehouse["instance_saves"], warehouse.codes())
    )
