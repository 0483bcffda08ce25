"""Tests for batch job idempotency, retries, recovery from interrupts and ledger maintenance."""

import logging
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from chartsift.jobs.batch import BatchJob, BatchOptions
from chartsift.jobs.ledger_upkeep import consolidate, reprocess_reloaded
from chartsift.jobs.runs import Run
from chartsift.operators import sizing
from chartsift.operators.extraction import extract_instances
from chartsift.operators.matching import term_matches
from chartsift.plans.batch_sql import MASTER_LEDGER
from chartsift.sources.schemas import INSTANCES, LONG, NOTE_LEDGER, TEXT, build_schema
from chartsift.sources.tables import Table
from tests import by_hand
from tests.support import assert_matches_sql, assert_same_rows, read_table, to_tuples

TEXT_COLUMNS = ["note_id", "note_text"]
ONE_ROW_PER_NOTE = build_schema(note_id=LONG, instance_id=TEXT)


def one_row_per_note(notes):
    return notes.select("note_id", col("note_id").cast("string").alias("instance_id"))


@pytest.fixture
def run_job(folder, data, lexicon):
    """Return a job runner that simulates a new process, using only state persisted in `folder`."""

    def run(annotate=one_row_per_note, schema=ONE_ROW_PER_NOTE, **options):
        job = BatchJob(folder, annotate, schema, BatchOptions(**options))
        job.ledger.create_if_absent(data["note_ledger"])
        job.run(data["notes"], lexicon.phrases)
        return job

    return run


@pytest.fixture
def worklist(awkward):
    return by_hand.build_worklist(awkward)


@pytest.fixture
def assert_processed_once(awkward):
    def check(job, note_ids):
        existing_ids = [row["note_id"] for row in read_table(awkward, "note_ledger")]
        for table, expected in (
            (job.output, note_ids),
            (job.ledger, existing_ids + note_ids),
        ):
            assert Counter(row.note_id for row in table.read().collect()) == Counter(
                expected
            )

    return check


def get_attempt_statuses(job):
    return sorted(
        to_tuples(job.latest_run().attempts().select("batch_no", "attempt", "status"))
    )


def test_job_is_idempotent_and_independent_of_batch_size(run_job, lexicon, awkward):
    extract = partial(extract_instances, lexicon=lexicon)
    job = run_job(extract, INSTANCES, batch_size=7, group_size=4)
    assert_same_rows(job.output.read(), by_hand.job_output(awkward))
    paths_before = job.output.paths(), job.ledger.paths()
    job = run_job(extract, INSTANCES)
    assert job.latest_run().n_notes == 0
    assert (job.output.paths(), job.ledger.paths()) == paths_before


def test_counts_are_logged_and_recorded_per_batch(run_job, awkward, worklist, caplog):
    def drop_first_and_duplicate_rest(notes):
        df = one_row_per_note(notes).filter(col("note_id") != worklist[0])
        return df.union(df)

    with caplog.at_level(logging.INFO, "chartsift"):
        job = run_job(drop_first_and_duplicate_rest, batch_size=len(worklist) - 2)
    counts_df = (
        job.latest_run().attempts().select("batch_no", "matched_notes", "output_rows")
    )
    assert_same_rows(
        counts_df, [(0, len(worklist) - 3, 2 * len(worklist) - 6), (1, 2, 4)]
    )
    assert f"distinct_hits={len(by_hand.hit_ids(awkward))}," in caplog.text
    assert f"notes_to_process={len(worklist)}," in caplog.text
    assert "matched_notes=2, output_rows=4" in caplog.text


def test_batch_is_retried_after_transient_failure(
    run_job, worklist, assert_processed_once
):
    calls = []

    def fail_once(batch):
        calls.append(batch.batch_no)
        if calls == [0, 1]:
            raise ValueError("made-up fault")

    job = run_job(n_batches=3, check=fail_once)
    assert calls == [0, 1, 2, 1]
    steps_df = (
        job.latest_run()
        .attempts()
        .select("step_no", "step_batches", "step_seconds")
        .distinct()
    )
    assert_same_rows(steps_df.drop("step_seconds"), [(0, 3), (1, 1)])
    assert get_attempt_statuses(job) == [
        (0, 1, "done"),
        (1, 1, "failed"),
        (1, 2, "done"),
        (2, 1, "done"),
    ]
    errors_df = job.latest_run().attempts().select("error").dropna()
    assert_same_rows(errors_df, [("ValueError: made-up fault",)])
    assert_processed_once(job, worklist)


def test_bad_record_fails_only_its_own_batch(run_job, worklist, assert_processed_once):
    attempt_counts = Counter()

    def fail_on_bad_record(notes):
        attempt_counts.update(
            row.batch_no for row in notes.select("batch_no").distinct().collect()
        )
        return one_row_per_note(
            notes.filter(assert_true(notes.note_id != worklist[25]).isNull())
        )

    job = run_job(fail_on_bad_record, batch_size=10)
    assert (
        Counter(batch_no for batch_no, _, _ in get_attempt_statuses(job))
        == attempt_counts
    )
    failed_attempts = [
        attempt
        for attempt in get_attempt_statuses(job)
        if attempt[2] in ("failed", "skipped")
    ]
    assert failed_attempts == [(2, 1, "failed"), (2, 2, "skipped")]
    assert (
        job.latest_run()
        .attempts()
        .filter("isnull(error) != (status = 'done')")
        .isEmpty()
    )
    assert_processed_once(job, worklist[:20] + worklist[30:])

    job = run_job()
    assert job.latest_run().n_notes == 10
    assert_processed_once(job, worklist)


def test_consecutive_batch_failures_abort_run(run_job, worklist, assert_processed_once):
    def simulate_outage(_):
        raise OSError("made-up outage")

    with pytest.raises(RuntimeError, match="3 batches in a row failed: OSError"):
        run_job(simulate_outage, batch_size=2)
    job = run_job()
    assert job.latest_run().count_skipped() == 3
    assert_processed_once(job, worklist[6:])


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_note_text_is_stored_once(
    run_job, tmp_path, awkward, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_rows)
    run_job(batch_size=10)
    files = [
        f for f in tmp_path.rglob("*.parquet") if "note_text" in pq.read_schema(f).names
    ]
    assert len(files) == len({file.parent for file in files})
    stored = [
        row
        for file in files
        for row in to_tuples(pq.read_table(file, columns=TEXT_COLUMNS))
    ]
    text_by_id = {note["note_id"]: note["note_text"] for note in by_hand.notes(awkward)}
    assert_same_rows(
        stored,
        [(note_id, text_by_id[note_id]) for note_id in by_hand.build_worklist(awkward)],
    )


def test_skipped_batch_output_is_rolled_back(run_job, worklist):
    def fail_first_batch(batch):
        if batch.batch_no == 0:
            raise ValueError("made-up fault")

    last_rn = len(worklist)
    job = run_job(batch_size=last_rn - 1, check=fail_first_batch)
    expected = [
        (0, 1, last_rn - 1, 2, "skipped", 0, 0),
        (1, last_rn, last_rn, 1, "done", 1, 1),
    ]
    assert_same_rows(job.batch_audit(job.latest_run()), expected)


@pytest.mark.parametrize(("size_before", "size_after"), [(1, 4), (2, 1)])
def test_resumes_when_interrupted_between_output_and_ledger_writes(
    run_job, folder, worklist, assert_processed_once, size_before, size_after
):
    def interrupt(batch):
        if batch.batch_no == 2:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_job(n_batches=4, group_size=size_before, check=interrupt)
    committed_paths = Table(folder / "ledger", NOTE_LEDGER).paths()
    resumed_batches = []
    job = run_job(group_size=size_after, check=resumed_batches.append)
    assert [batch.batch_no for batch in resumed_batches] == [2, 3]
    assert committed_paths.items() < job.ledger.paths().items()
    assert_processed_once(job, worklist)


def test_resumes_when_interrupted_after_ledger_write(
    run_job, worklist, assert_processed_once, monkeypatch
):
    def interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Run, "record", interrupt)
        run_job(n_batches=2, group_size=2)
    assert_processed_once(run_job(group_size=1), worklist)


def test_failed_attempt_count_persists_across_restarts(run_job):
    def fail_then_interrupt(batch):
        raise ValueError("made-up fault") if batch.attempt == 1 else KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_job(check=fail_then_interrupt)
    assert get_attempt_statuses(run_job()) == [(0, 1, "failed"), (0, 2, "done")]


def test_incremental_ledger_consolidation_matches_full_load(folder, data, awkward):
    master_ledger = Table(folder, NOTE_LEDGER)
    ledger_df = data["note_ledger"]
    for predicate in ("station = 1", "station IS DISTINCT FROM 1", "station = 1"):
        consolidate(master_ledger, ledger_df.filter(predicate))
    assert_matches_sql(master_ledger.read(), MASTER_LEDGER, awkward)
