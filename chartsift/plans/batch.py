"""Queries for the batch job, its individual steps and ledger maintenance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartsift.jobs import ledger_upkeep
from chartsift.jobs.annotate import annotate_notes, export_resources
from chartsift.jobs.batch import BatchJob, write_hits, write_worklist
from chartsift.jobs.review_loop import maintain_stores
from chartsift.jobs.review_store import ReviewTables
from chartsift.operators import extraction
from chartsift.operators.keywords import filter_keyword_hits, parse_phrases
from chartsift.operators.ledger import reconcile, unprocessed
from chartsift.operators.matching import term_matches
from chartsift.plans.training import (
    train_and_save_final_classifier,
    unpack_warehouse_model,
)
from chartsift.sources.lexicon_files import read_lines, write_keyword_file
from chartsift.sources.schemas import NOTE_LEDGER, TERM_MATCHES
from chartsift.sources.stores import Source, Stores, ledger_table
from chartsift.sources.tables import Table
from chartsift.sources.workspace import new_work_folder
from chartsift.warehouse import TERMS, Warehouse


def keyword_search(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return the hit table: notes containing all words of any keyword file line."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "search")
    phrases = parse_phrases(
        read_lines(spark, write_keyword_file(warehouse["keyword_lines"], work_dir))
    )
    return write_hits(
        work_dir,
        filter_keyword_hits(warehouse["notes"], phrases).select("note_id").distinct(),
    )


def build_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return the worklist: unprocessed keyword hits, numbered and assigned to batches."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "worklist")
    hits = (
        filter_keyword_hits(warehouse["notes"], warehouse.phrases())
        .drop("note_text")
        .distinct()
    )
    return write_worklist(work_dir, unprocessed(hits, warehouse["note_ledger"])).rows


def extract_new_instances(spark: SparkSession, source: Source) -> DataFrame:
    """Run the batch job without a classifier and return marked, flagged, categorized instances."""
    return _run_batch_job(Warehouse(spark, source), model_dir=None).output.read()


def annotate_and_score_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save a classifier, then run the full batch job and return its scored output."""
    warehouse = Warehouse(spark, source)
    return _run_batch_job(
        warehouse, train_and_save_final_classifier(warehouse)
    ).output.read()


def _run_batch_job(warehouse: Warehouse, model_dir: str | None) -> BatchJob:
    work_dir = new_work_folder(warehouse.spark, "batch")
    resource_dir = export_resources(warehouse, (work_dir / "resources").path)
    job = annotate_notes(
        warehouse.spark, warehouse.path, resource_dir, model_dir, work_dir.path
    )
    if n_skipped := job.latest_run().count_skipped():
        raise RuntimeError(
            f"the output lacks {n_skipped} skipped batches; see {work_dir.path}/runs"
        )
    return job


def publish_review_table(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the batch job's newly scored instances into the review table and return it."""
    warehouse = Warehouse(spark, source)
    tables = ReviewTables(new_work_folder(spark, "review"))
    tables.mentions.create_if_absent(warehouse["mentions"])
    job = _run_batch_job(warehouse, train_and_save_final_classifier(warehouse))
    return tables.publish_job(job.folder, warehouse.term_map())


def maintain_stored_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored copies of the review and quarantine tables after all four maintenance steps."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "upkeep")
    tables = ReviewTables(work_dir / "review")
    job_dir = work_dir / "job"
    tables.mentions.create_if_absent(warehouse["mentions"])
    ledger = ledger_table(job_dir).create_if_absent(warehouse["note_ledger"])
    stores = Stores(warehouse.path, tables.folder.path, job_dir.path)
    maintain_stores(
        spark, stores, warehouse.lexicon(), unpack_warehouse_model(warehouse)
    )
    return tables.with_ledger_dates(ledger.read())


def batch_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count the notes read, notes matched and instances extracted per worklist batch."""
    warehouse = Warehouse(spark, source)
    lexicon = warehouse.lexicon()
    hits = filter_keyword_hits(warehouse["notes"], lexicon.phrases).dropDuplicates(
        ["note_id"]
    )
    return extraction.compute_batch_metrics(
        unprocessed(hits, warehouse["note_ledger"]), lexicon
    )


def ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report unprocessed, archived and reloaded notes, ledger duplicates and patient mismatches."""
    warehouse = Warehouse(spark, source)
    return reconcile(warehouse["notes"], warehouse["note_ledger"])


def reprocess_reloaded_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Re-extract instances from reloaded notes and return the updated ledger."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "reprocess")
    ledger = Table(work_dir / "ledger", NOTE_LEDGER).create_if_absent(
        warehouse["note_ledger"]
    )
    instances = Table(work_dir / "instances", TERM_MATCHES)
    extract = partial(term_matches, rules=warehouse.rules(TERMS))
    return ledger_upkeep.reprocess_reloaded(
        warehouse["notes"], ledger, {instances: extract}
    )


def consolidate_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the appended records into the master ledger and return it, with one row per note."""
    master_ledger = Table(new_work_folder(spark, "master-ledger"), NOTE_LEDGER)
    return ledger_upkeep.consolidate(
        master_ledger, Warehouse(spark, source)["note_ledger"]
    )
