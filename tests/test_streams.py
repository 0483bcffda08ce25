"""Test that streaming results match batch results regardless of arrival order or replays."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartsift.operators.extraction import extract_review_snippets
from chartsift.plans.annotations_sql import (
    LATEST_ANNOTATIONS,
    SAVE_OUTCOMES,
    VALID_INSTANCE_SAVES,
)
from chartsift.sources.schemas import LONG, build_schema
from chartsift.streaming.base import IncrementalSummary
from chartsift.streaming.instances import InstanceStream
from chartsift.streaming.summaries import (
    AnnotationStream,
    DailyHitStream,
    PatientCountStream,
)
from tests import by_hand
from tests.by_hand import group_by, count_distinct
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def deliver(awkward, tmp_path):
    """Provide a helper that writes a third of a table and returns the stream's input directory."""

    def write_part(table_name, part_index):
        table = pq.read_table(f"{awkward}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(table[part_index::3], input_dir / f"{part_index}.parquet")
        return str(input_dir)

    return write_part


@pytest.fixture
def feed(deliver):
    """Provide a helper that streams a table in three micro-batches and replays the second.

    Each batch runs in a new query. For summary streams, check after each batch that the stored
    keys are unique and that the state tracking seen keys is kept in RocksDB.
    """

    def stream_table(table_name, stream_factory):
        for part_index in range(3):
            stream = stream_factory()
            input_dir = deliver(table_name, part_index)
            stream.start(input_dir).awaitTermination()
            if part_index == 1:
                # Delete the commit file so Spark treats the batch as interrupted and replays it.
                for commit_file in Path(stream.folder.path).glob(
                    "progress/commits/*1*"
                ):
                    commit_file.unlink()
                stream_factory().start(input_dir).awaitTermination()
            if summary := getattr(stream, "summary", None):
                stored_df = stream.folder.spark.read.parquet(*summary.paths().values())
                assert (
                    stored_df.groupBy(*summary.key)
                    .count()
                    .filter("count > 1")
                    .isEmpty()
                )
                assert any(
                    Path(stream.folder.path).glob("progress/state/**/*.changelog")
                )
        return stream

    return stream_table


def test_extraction_stream_matches_batch_output(
    feed, folder, data, lexicon, awkward, monkeypatch
):
    monkeypatch.setattr("chartsift.streaming.instances.MAX_LEDGER_PARTS", 2)
    stream_factory = partial(InstanceStream.extracting, folder / "job", lexicon)
    stream_factory().ledger.create_if_absent(data["note_ledger"])
    stream = feed("notes", stream_factory)
    assert_same_rows(stream.output.read(), by_hand.job_output(awkward))
    added_df = stream.ledger.read().exceptAll(data["note_ledger"])
    assert sorted(row.note_id for row in added_df.collect()) == by_hand.build_worklist(
        awkward
    )
    assert len(stream.ledger.paths()) == 2


def test_scoring_stream_recovers_from_failure_between_output_and_ledger_writes(
    deliver, folder, data, lexicon, classifier, awkward, monkeypatch
):
    def failing_append(*_):
        raise OSError("made-up fault")

    stream = InstanceStream.scoring(folder / "job", lexicon, classifier)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stream.ledger, "append", failing_append)
        stream.start(deliver("notes", 2)).awaitTermination()
    assert not stream.output.read().isEmpty()
    deliver("notes", 0)
    stream.start(deliver("notes", 1)).awaitTermination()
    hits_df = data["notes"].filter(col("note_id").isin(by_hand.hit_ids(awkward)))
    expected_df = classifier.score(extract_review_snippets(hits_df, lexicon), "snippet")
    assert_same_rows(stream.output.read(), expected_df)


def test_patient_count_stream_matches_sql(feed, folder, awkward):
    stream = feed("mentions", partial(PatientCountStream, folder / "job"))
    counts_sql = """
        SELECT patient_id, category1, prediction, count(*), count(DISTINCT instance_id),
            max(nullif(probability, 'nan'::DOUBLE))
        FROM mentions GROUP BY ALL"""
    assert_same_rows(stream.summary.read(), run_sql(counts_sql, awkward))


def test_annotation_stream_matches_sql(feed, folder, codes, awkward):
    stream = feed("instance_saves", partial(AnnotationStream, folder / "job", codes))
    latest_df = stream.summary.read().drop("n_saves", "first_saved_at")
    assert_same_rows(
        latest_df, run_sql(LATEST_ANNOTATIONS, awkward).select(latest_df.columns)
    )
    history_sql = f"""
        SELECT instance_id, count(*), min(saved_at) FROM ({VALID_INSTANCE_SAVES}) GROUP BY ALL"""
    history_df = stream.summary.read().select(
        "instance_id", "n_saves", "first_saved_at"
    )
    assert_same_rows(history_df, run_sql(history_sql, awkward))
    invalid_sql = (
        f"FROM ({SAVE_OUTCOMES}) WHERE outcome NOT IN ('stored', 'already_saved')"
    )
    assert_same_rows(stream.refused(), run_sql(invalid_sql, awkward))


def test_daily_hit_stream_matches_reference(feed, folder, lexicon, awkward):
    stream = feed("notes", partial(DailyHitStream, folder / "job", lexicon.phrases))
    dated_notes = [note for note in by_hand.notes(awkward) if note["etl_date"]]
    expected = []
    for day, notes in group_by(
        dated_notes, lambda note: note["etl_date"].date()
    ).items():
        hits = [note for note in notes if note["note_id"] in by_hand.hit_ids(awkward)]
        n_null_text = sum(note["note_text"] is None for note in notes)
        n_patients = count_distinct(note["patient_id"] for note in hits)
        expected.append((day, len(notes), n_null_text, len(hits), n_patients))
    assert_same_rows(stream.summary.read(), expected)


def test_summary_update_is_idempotent_and_rewrites_only_affected_buckets(spark, folder):
    def merge_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    summary = IncrementalSummary(
        folder, build_schema(id=LONG, n=LONG), ["id"], merge_counts, n_buckets=4
    )
    summary.update(spark.range(100).selectExpr("id", "1L AS n"), "first")
    paths_before = summary.paths()
    for _ in range(2):
        summary.update(spark.range(1).selectExpr("id", "5L AS n"), "second")
    assert (
        len(paths_before) == 4
        and len(summary.paths().items() - paths_before.items()) == 1
    )
    stored_df = spark.read.parquet(*summary.paths().values())
    assert_same_rows(stored_df, [(0, 6), *((key, 1) for key in range(1, 100))])
