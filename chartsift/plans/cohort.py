"""Queries for cohort membership, supporting evidence and agreement with structured form data."""

from pyspark.sql import DataFrame, SparkSession

from chartsift.jobs.cohort import assess_patients, update_hit_summaries
from chartsift.jobs.review_loop import deliver_cohort
from chartsift.operators import cohorts, evidence
from chartsift.operators.cohorts import CohortDefinition
from chartsift.operators.identity import resolve_patient_identities
from chartsift.plans.origins import ISLAND_COHORT
from chartsift.plans.training import unpack_warehouse_model
from chartsift.sources.stores import Source, Stores
from chartsift.sources.workspace import new_work_folder
from chartsift.warehouse import EXCLUSIONS, TERMS, Warehouse


def notes_to_reviewed_cohort(
    spark: SparkSession, source: Source, cohort: CohortDefinition = ISLAND_COHORT
) -> DataFrame:
    """Run the full pipeline (score, publish, annotate, correct) and return the stored cohort."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "loop")
    stores = Stores(warehouse.path, (work_dir / "review").path, (work_dir / "job").path)
    return deliver_cohort(
        spark, stores, warehouse.lexicon(), unpack_warehouse_model(warehouse), cohort
    )


def station_cohort_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count notes at the search, matching and exclusion stages per station and month."""
    warehouse = Warehouse(spark, source)
    return evidence.build_station_funnel(
        warehouse["notes"],
        warehouse.phrases(),
        warehouse.rules(TERMS),
        warehouse.rules(EXCLUSIONS),
    )


def patient_evidence_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize when and how widely each category is mentioned in each patient's notes."""
    warehouse = Warehouse(spark, source)
    return evidence.build_evidence_timeline(
        warehouse["notes"],
        warehouse.rules(TERMS),
        warehouse.rules(EXCLUSIONS),
        warehouse.term_map(),
    )


def approx_cohort_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly and cumulative patients with keyword hits from stored summaries."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "hit-summaries")
    return evidence.estimate_cohort_sizes(
        update_hit_summaries(work_dir, warehouse["notes"], warehouse.phrases(), "all")
    )


def structured_agreement(
    spark: SparkSession, source: Source, cohort: CohortDefinition = ISLAND_COHORT
) -> DataFrame:
    """Compute per-category agreement on patient origin between notes and structured forms."""
    warehouse = Warehouse(spark, source)
    return cohorts.compute_form_agreement(
        warehouse["mentions"], warehouse.origins(cohort), cohort
    )


def newly_identified_patients(
    spark: SparkSession, source: Source, cohort: CohortDefinition = ISLAND_COHORT
) -> DataFrame:
    """Find cohort patients identified by their notes but not by structured forms."""
    warehouse = Warehouse(spark, source)
    return cohorts.find_newly_identified_patients(
        warehouse["mentions"], warehouse.origins(cohort), cohort
    )


def conflicting_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Find patients whose notes both state and negate an origin, with their latest assessment."""
    warehouse = Warehouse(spark, source)
    return cohorts.find_conflicting_evidence(
        warehouse["mentions"], warehouse["patient_saves"], warehouse.codes()
    )


def birthplace_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Compare recorded birthplaces with notes and flag origins supported only by birthplace."""
    warehouse = Warehouse(spark, source)
    return cohorts.summarize_birthplace_evidence(
        warehouse["patients"], warehouse.term_map(), warehouse["mentions"]
    )


def facility_cohort_rollup(
    spark: SparkSession, source: Source, cohort: CohortDefinition = ISLAND_COHORT
) -> DataFrame:
    """Count cohort patients found by notes, forms or either, per facility, state and overall."""
    warehouse = Warehouse(spark, source)
    tables = warehouse["patients"], warehouse["mentions"], warehouse.origins(cohort)
    return cohorts.build_facility_rollup(*tables, cohort)


def patient_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group patient IDs linked by shared charts so one person's evidence is reviewed together."""
    warehouse = Warehouse(spark, source)
    note_records = (
        warehouse["notes"].drop("note_text").unionByName(warehouse["note_ledger"])
    )
    return resolve_patient_identities(note_records, warehouse["mentions"])


def patient_assessment_model(
    spark: SparkSession, source: Source, cohort: CohortDefinition = ISLAND_COHORT
) -> DataFrame:
    """Predict an assessment for every patient using a model trained on reviewed patients."""
    warehouse = Warehouse(spark, source)
    return assess_patients(
        warehouse["mentions"],
        warehouse.origins(cohort),
        warehouse["patient_saves"],
        warehouse.codes(),
        cohort,
        new_work_folder(spark, "assessment-model"),
    )
