"""Jobs that span a job folder and a review folder: the end-to-end pipeline and maintenance."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartsift.jobs.annotate import build_instance_job, load_scorer
from chartsift.jobs.batch import BatchJob
from chartsift.jobs.ledger_upkeep import reprocess_reloaded
from chartsift.jobs.review_store import AnnotationTables, ReviewTables
from chartsift.jobs.timing import logged_step
from chartsift.operators.cohorts import CohortDefinition, build_reviewed_cohort
from chartsift.operators.extraction import Lexicon, extract_review_snippets
from chartsift.operators.ledger import latest_entries
from chartsift.operators.review_table import VALID
from chartsift.sources.folders import Folder
from chartsift.sources.stores import Stores
from chartsift.sources.tables import Table
from chartsift.warehouse import Warehouse

log = logging.getLogger(__name__)


def deliver_cohort(
    spark: SparkSession,
    stores: Stores,
    lexicon: Lexicon,
    model_dir: str,
    cohort: CohortDefinition,
) -> DataFrame:
    """Score the new notes, publish them, store the annotations, and overwrite the cohort table.

    The cohort is built from the stored tables, so notes since removed from the input still count.
    """
    warehouse = Warehouse(spark, stores.input_dir)
    review_folder = Folder(spark, stores.review_dir)
    job = build_instance_job(
        Folder(spark, stores.job_dir), lexicon, load_scorer(warehouse, model_dir)
    )
    job.ledger.create_if_absent(warehouse["note_ledger"])
    job.run(warehouse["notes"], lexicon.phrases)

    tables = ReviewTables(review_folder)
    annotations = AnnotationTables(review_folder)
    codes = warehouse.codes()
    tables.mentions.create_if_absent(warehouse["mentions"])
    tables.publish_job(job.folder, lexicon.term_map)
    members = build_reviewed_cohort(
        tables.mentions.read(),
        job.output.read(),
        annotations.upsert_instances(warehouse["instance_saves"], codes),
        annotations.append_patients(warehouse["patient_saves"], codes),
        warehouse.origins(cohort),
        codes,
        cohort,
    )
    return Table(review_folder / "cohort", members.schema).replace(members)


def maintain_stores(
    spark: SparkSession, stores: Stores, lexicon: Lexicon, model_dir: str
) -> dict[str, int]:
    """Run maintenance on existing job and review folders; return the change count for each stage.

    Rescores reloaded notes, deduplicates the ledger by note, applies the current categories to the
    review table, and quarantines its invalid rows. Each table is compacted into one part. The job
    is safe to rerun after an interruption at any point.
    """
    warehouse = Warehouse(spark, stores.input_dir)
    scorer = load_scorer(warehouse, model_dir)
    tables = ReviewTables(Folder(spark, stores.review_dir))
    job = build_instance_job(Folder(spark, stores.job_dir), lexicon, scorer)
    _require_idle(job, tables)
    tables.publish_job(job.folder, lexicon.term_map)

    def build_review_rows(notes: DataFrame) -> DataFrame:
        scored = scorer.score(extract_review_snippets(notes, lexicon), "snippet")
        return scored.withColumn("category1", lit(None).cast("string"))

    extractors = {tables.mentions: build_review_rows}
    # A streaming job's folder has no runs, and its output is no longer needed once published.
    if job.latest_run():
        extractors[job.output] = job.annotate
    with logged_step(log, "upkeep") as metrics:
        ledger = reprocess_reloaded(warehouse["notes"], job.ledger, extractors)
        tables.mark_published(job.folder, job.output.paths())
        metrics["reloaded_notes"] = ledger.filter("refreshed").count()
        deduplicated = job.ledger.replace(latest_entries(job.ledger.read()))
        metrics["merged_ledger_rows"] = ledger.count() - deduplicated.count()
        recategorized = tables.recategorize(lexicon.term_map)
        metrics["recategorized_rows"] = recategorized.filter("changed").count()
        validated = tables.repair(
            tables.mentions.read(), warehouse["patients"], warehouse.codes()
        )
        metrics["quarantined_rows"] = validated.filter(col("verdict") != VALID).count()
    return metrics


def _require_idle(job: BatchJob, tables: ReviewTables) -> None:
    for table in (job.ledger, tables.mentions):
        table.require()
    if (run := job.latest_run()) and not run.is_finished:
        raise RuntimeError(f"{run.name} in {job.folder.path} has to be finished first")
