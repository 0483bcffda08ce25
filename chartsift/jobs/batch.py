"""Batch job: find keyword hits, build a worklist of new notes, and process it in batches.

Hits are listed and numbered without their text. The text of the worklist notes is then shuffled and
written once, partitioned by batch, so each batch reads only its own notes.

A batch is the unit of failure, but is far too small to saturate a cluster, so each step processes a
group of batches in one Spark job. If that job fails, the failure is recorded and the group is
bisected until the failing batch is isolated. A batch that fails validation uses up an attempt
immediately, without affecting the rest of its group.

A step writes its output, then its ledger rows, then its attempt record, all keyed by step number.
These writes are idempotent: repeating a step number overwrites the earlier data, so a run can
resume after an interruption at any point without losing or duplicating rows.
"""

import logging
import time
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull
from pyspark.sql.types import StructType

from chartsift.jobs.runs import DONE, FAILED, GROUP_FAILED, SKIPPED, Batch, Run
from chartsift.jobs.timing import logged_step
from chartsift.operators.keywords import Phrase, filter_keyword_hits
from chartsift.operators.ledger import (
    BATCH_SIZE,
    Worklist,
    flag_unprocessed,
    make_worklist,
)
from chartsift.operators.lookups import LookupTable
from chartsift.sources.folders import Folder
from chartsift.sources.frames import observe_row_count
from chartsift.sources.schemas import (
    LONG,
    NOTE_LEDGER,
    NOTES,
    SCORED_INSTANCES,
    enforce_schema,
    build_schema,
)
from chartsift.sources.stores import ledger_table
from chartsift.sources.tables import BASE, Table

log = logging.getLogger(__name__)

HITS = build_schema(note_id=LONG)
WORKLIST = build_schema(NOTE_LEDGER, rn=LONG, batch_no=LONG)

_BATCHES_PER_CORE = 4
_WORKLIST_NOTES = build_schema(NOTES, batch_no=LONG)


@dataclass(frozen=True)
class BatchOptions:
    """Batching and failure-handling options for a run.

    ``n_batches``, if given, overrides ``batch_size``. ``group_size`` is the number of batches per
    Spark job and defaults to four per cluster core. ``check`` is called with each batch and its
    counts after the output is written and before the ledger is updated; raising fails the batch.
    Once ``max_skips_in_a_row`` batches have been skipped due to Spark job failures with no success
    in between, the failure is assumed to be systemic and the run aborts; the next call resumes it.
    """

    batch_size: int = BATCH_SIZE
    n_batches: int | None = None
    group_size: int | None = None
    max_attempts: int = 2
    max_skips_in_a_row: int = 3
    check: Callable[[Batch], None] | None = None


def write_hits(folder: Folder, hits: DataFrame) -> DataFrame:
    """Overwrite the job folder's hits table with ``hits``, which has one row per note."""
    with logged_step(log, "keyword search") as metrics:
        hits, observation = observe_row_count(hits)
        stored = Table(folder / "hits", HITS).replace(hits)
        metrics["distinct_hits"] = observation.get["n"]
    return stored


def write_worklist(
    folder: Folder, new_hits: DataFrame, options: BatchOptions = BatchOptions()
) -> Worklist:
    """Number and batch the given distinct notes, and overwrite the job folder's worklist."""
    with logged_step(log, "worklist") as metrics:
        worklist = make_worklist(new_hits, options.batch_size, options.n_batches)
        stored = Table(folder / "worklist", WORKLIST).replace(worklist.rows)
        metrics["notes_to_process"] = worklist.n_notes
    return replace(worklist, rows=stored)


class BatchJob:
    """Manages ``hits``, ``worklist``, ``texts``, ``instances``, ``ledger`` and ``runs`` in a folder.

    ``annotate`` transforms notes into rows matching ``output_schema``.
    """

    def __init__(
        self,
        folder: Folder,
        annotate: Callable[[DataFrame], DataFrame],
        output_schema: StructType,
        options: BatchOptions = BatchOptions(),
    ):
        self.spark = folder.spark
        self.folder = folder
        self.annotate = annotate
        self.options = options
        self.output = get_output_table(folder, output_schema)
        self.ledger = ledger_table(folder)

    def run(self, notes: DataFrame, phrases: Sequence[Phrase]) -> Run:
        """Resume the interrupted run, if there is one; otherwise process the new hits."""
        run = self.latest_run()
        if run is None or run.is_finished:
            run = self._plan(notes, phrases)
        with logged_step(log, run.name) as metrics:
            self._work_through(run)
            run.finish()
            metrics.update(notes=run.n_notes, skipped=run.count_skipped())
        return run

    def latest_run(self) -> Run | None:
        return Run.latest(self.folder)

    def note_audit(self, run: Run) -> DataFrame:
        """Return the batch number and the ledger and output counts for each note in a run."""
        worklist = self.spark.read.schema(WORKLIST).parquet(run.worklist_path)
        ledger_counts = (
            self.ledger.read().groupBy("note_id").agg(F.count("*").alias("ledger_rows"))
        )
        return (
            worklist.select("note_id", "batch_no")
            .join(ledger_counts, "note_id", "left")
            .join(_count_output_per_note(self.output.read()), "note_id", "left")
            .fillna(0)
        )

    def batch_audit(self, run: Run) -> DataFrame:
        """Return the latest status and the output and ledger row counts for each batch in a run."""
        totals = (F.sum(name).alias(name) for name in ("output_rows", "ledger_rows"))
        return (
            run.last_attempts()
            .select(
                "batch_no",
                "first_rn",
                "last_rn",
                col("attempt").alias("attempts"),
                "status",
            )
            .join(self.note_audit(run).groupBy("batch_no").agg(*totals), "batch_no")
        )

    def _plan(self, notes: DataFrame, phrases: Sequence[Phrase]) -> Run:
        notes = enforce_schema(notes, NOTES)
        # Deduplicating on the join key lets the ledger join reuse the same shuffle.
        matches = (
            filter_keyword_hits(notes, phrases)
            .drop("note_text")
            .dropDuplicates(["note_id"])
        )
        hits = write_hits(self.folder, flag_unprocessed(matches, self.ledger.read()))
        worklist = write_worklist(
            self.folder, hits.filter("is_new").drop("is_new"), self.options
        )
        # Both branches filter out notes without keyword hits before the shuffle.
        lookup = LookupTable(worklist.rows.select("note_id"), "note_id")
        candidates = (
            lookup.join(notes, "left_semi")
            if lookup.is_small
            else filter_keyword_hits(notes, phrases)
        )
        texts = Table(self.folder / "texts", _WORKLIST_NOTES)
        texts.replace(worklist.with_text(candidates), partition_by="batch_no")
        return Run.start(
            self.folder, texts.paths()[BASE], worklist.n_notes, worklist.batch_size
        )

    def _work_through(self, run: Run) -> None:
        """Process pending batches until each is done or skipped."""
        n_cores = self.spark.sparkContext.defaultParallelism
        group_size = self.options.group_size or _BATCHES_PER_CORE * n_cores
        groups = deque(batched(run.pending(), group_size))
        step_counter = count(run.n_steps)
        consecutive_skips = 0
        while groups:
            group = groups.popleft()
            results = self._step(run, next(step_counter), group)
            if results[0].status == GROUP_FAILED:
                groups.extendleft([group[len(group) // 2 :], group[: len(group) // 2]])
            elif failed := [
                batch
                for batch, result in zip(group, results)
                if result.status == FAILED
            ]:
                groups.appendleft(
                    [replace(batch, attempt=batch.attempt + 1) for batch in failed]
                )
            wrote_output = results[0].output_rows is not None
            consecutive_skips = (
                0
                if wrote_output
                else consecutive_skips + (results[0].status == SKIPPED)
            )
            if groups and consecutive_skips >= self.options.max_skips_in_a_row:
                raise RuntimeError(
                    f"{consecutive_skips} batches in a row failed: {results[0].error}"
                )

    def _step(self, run: Run, step_no: int, group: Sequence[Batch]) -> list[Batch]:
        """Attempt a group and record each batch's result. Only successful batches keep their rows."""
        part = f"{run.name}-step-{step_no:08d}"
        start_time = time.monotonic()
        try:
            results = self._attempt(run, group, part)
        except Exception as error:
            self.ledger.withdraw(part)
            self.output.withdraw(part)
            results = [self._charged(batch, error) for batch in group]
            if len(group) > 1:
                results = [replace(batch, status=GROUP_FAILED) for batch in results]
        seconds = time.monotonic() - start_time
        run.record(step_no, results, seconds)
        for batch in results:
            level = logging.INFO if batch.status == DONE else logging.ERROR
            log.log(
                level,
                "%s, one of %d that took %.1f s together",
                batch,
                len(group),
                seconds,
            )
        return results

    def _attempt(self, run: Run, group: Sequence[Batch], part: str) -> list[Batch]:
        """Write the group's output, validate each batch, and add those that pass to the ledger."""
        reader = self.spark.read.schema(_WORKLIST_NOTES).option(
            "basePath", run.worklist_path
        )
        notes = reader.parquet(
            *(f"{run.worklist_path}/batch_no={b.batch_no}" for b in group)
        )
        output = self.output.append(self.annotate(notes), part)
        results = [self._checked(batch) for batch in _with_counts(group, notes, output)]
        if failed_batch_nos := [
            batch.batch_no for batch in results if batch.status != DONE
        ]:
            notes = notes.filter(~col("batch_no").isin(failed_batch_nos))
            self.output.append(output.join(notes, "note_id", "left_semi"), part)
        self.ledger.append(notes.select(NOTE_LEDGER.names), part)
        return results

    def _checked(self, batch: Batch) -> Batch:
        try:
            if self.options.check:
                self.options.check(batch)
        except Exception as error:
            return self._charged(batch, error)
        return replace(batch, status=DONE)

    def _charged(self, batch: Batch, error: Exception) -> Batch:
        status = FAILED if batch.attempt < self.options.max_attempts else SKIPPED
        return replace(batch, status=status, error=f"{type(error).__name__}: {error}")


def get_output_table(folder: Folder, schema: StructType) -> Table:
    """Return the instances table of a job folder."""
    return Table(folder / "instances", schema)


def get_completed_output_paths(folder: Folder) -> dict[str, str]:
    """Return a job folder's output paths by part name, excluding those of an unfinished run."""
    parts = get_output_table(folder, SCORED_INSTANCES).paths()
    run = Run.latest(folder)
    if run is None or run.is_finished:
        return parts
    return {name: path for name, path in parts.items() if not name.startswith(run.name)}


def _count_output_per_note(output: DataFrame) -> DataFrame:
    return output.groupBy("note_id").agg(
        F.count("*").alias("output_rows"),
        count_distinct("instance_id").alias("n_instances"),
    )


def _with_counts(
    group: Sequence[Batch], notes: DataFrame, output: DataFrame
) -> list[Batch]:
    counts = (
        notes.join(output.groupBy("note_id").count(), "note_id", "left")
        .groupBy("batch_no")
        .agg(F.count("count"), zeroifnull(F.sum("count")))
        .collect()
    )
    return [
        replace(batch, matched_notes=matched_notes, output_rows=output_rows)
        for batch, (_, matched_notes, output_rows) in zip(
            group, sorted(counts), strict=True
        )
    ]
