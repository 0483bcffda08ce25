"""Cohort jobs that persist results for later runs: monthly summaries and the assessment model."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType

from chartsift.jobs.training import log_quality
from chartsift.models.assessment import (
    fit_assessment_model,
    build_patient_features,
    propose_assessments,
)
from chartsift.operators.codes import CodeLists
from chartsift.operators.cohorts import CohortDefinition
from chartsift.operators.evidence import merge_hit_summaries, summarize_monthly_hits
from chartsift.operators.examples import TEST
from chartsift.operators.keywords import Phrase
from chartsift.sources.folders import SUCCESS_MARKER, Folder
from chartsift.sources.schemas import DATE, LONG, build_schema
from chartsift.sources.tables import Table
from chartsift.sources.workspace import checkpoint_dataframe

HIT_SUMMARIES = build_schema(load_month=DATE, n_notes=LONG, patients=BinaryType())


def update_hit_summaries(
    folder: Folder, notes: DataFrame, phrases: Sequence[Phrase], load_name: str
) -> DataFrame:
    """Write a load's monthly summaries and return the summaries of all loads, merged by month.

    Loads may overlap in months and patients, but not in notes. Rerunning a load overwrites it.
    """
    table = Table(folder, HIT_SUMMARIES)
    table.append(summarize_monthly_hits(notes, phrases), load_name)
    return merge_hit_summaries(table.read())


def assess_patients(
    mentions: DataFrame,
    origins: DataFrame,
    saves: DataFrame,
    codes: CodeLists,
    cohort: CohortDefinition,
    folder: Folder,
) -> DataFrame:
    """Train, save and evaluate the assessment model; return a proposed assessment per patient."""
    features = checkpoint_dataframe(
        build_patient_features(mentions, origins, saves, codes, cohort)
    )
    model = fit_assessment_model(features)
    if model is None:
        return propose_assessments(features, None)
    version = folder.next_version()
    model.save(version.path)
    version.write_file(SUCCESS_MARKER, "")
    # Reload the model: a freshly fitted one has a training summary that is not always serializable.
    proposals = propose_assessments(features, PipelineModel.load(version.path))
    test_proposals = proposals.filter(col("split_name") == TEST)
    log_quality(
        "test patients", test_proposals.withColumnRenamed("assessment", "label")
    )
    return proposals
