"""Ledger maintenance jobs that run between batch runs."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, lit

from chartsift.jobs.timing import logged_step
from chartsift.operators.ledger import latest_entries, reconcile
from chartsift.operators.lookups import LookupTable
from chartsift.operators.review_table import with_note_id
from chartsift.sources.frames import observe_row_count
from chartsift.sources.schemas import NOTE_LEDGER, enforce_schema
from chartsift.sources.tables import Table
from chartsift.sources.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)


def consolidate(master: Table, records: DataFrame) -> DataFrame:
    """Merge appended records into the master ledger, keeping the latest row per note."""
    existing = master.create_if_absent().read()
    return master.replace(
        latest_entries(existing.union(enforce_schema(records, NOTE_LEDGER)))
    )


def reprocess_reloaded(
    notes: DataFrame,
    ledger: Table,
    extractors: Mapping[Table, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Rerun extraction for notes that were reloaded after being processed.

    ``extractors`` maps one or more instance tables to the functions that build their rows from
    notes. Instances are replaced before ledger rows, so the notes are detected again if the job is
    interrupted in between. Returns the ledger with a ``refreshed`` flag and, for refreshed rows,
    ``n_instances``.
    """
    ledger_df = ledger.read()
    with logged_step(log, "reloaded notes") as metrics:
        ids, observation = observe_row_count(
            reconcile(notes, ledger_df).filter("note_state = 'reloaded'")
        )
        reloaded_ids = LookupTable(
            checkpoint_dataframe(ids.select("note_id")), "note_id"
        )
        metrics["notes"] = observation.get["n"]
        reloaded_notes = reloaded_ids.join(notes, "left_semi")

        for table, extract in extractors.items():
            extracted = extract(reloaded_notes)
            retained = reloaded_ids.join(
                with_note_id(table.read(extracted.schema)), "left_anti"
            )
            stored = table.replace(retained.select(extracted.columns).union(extracted))

        counts = (
            reloaded_ids.join(with_note_id(stored), "left_semi")
            .groupBy("note_id")
            .agg(count_distinct("instance_id").alias("n_instances"))
        )
        refreshed = (
            reloaded_notes.select(*NOTE_LEDGER.names, lit(True).alias("refreshed"))
            .distinct()
            .join(counts, "note_id", "left")
            .fillna({"n_instances": 0})
        )
        unchanged = reloaded_ids.join(ledger_df, "left_anti").withColumn(
            "refreshed", lit(False)
        )
        return ledger.replace(
            refreshed.unionByName(unchanged, allowMissingColumns=True)
        )
