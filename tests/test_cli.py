"""End-to-end tests that run the CLI commands in typical workflow order."""

import json
from datetime import UTC, datetime

import pytest

from chartsift.cli import QUERIES, main
from chartsift.jobs.batch import get_output_table
from chartsift.jobs.review_store import AnnotationTables, ReviewTables
from chartsift.models.supplied import unpack_model
from chartsift.plans.annotations_sql import VALID_PATIENT_SAVES
from chartsift.plans.review_sql import CATEGORY_PIVOT
from chartsift.sources.csv_files import write_csv
from chartsift.sources.schemas import INSTANCES, SCORED_INSTANCES
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    read_table,
    write_tables,
)


@pytest.fixture
def run(spark, awkward, folder):
    """Return a command runner that uses the edge-case tables and resolves locations under `folder`."""

    def run_command(command, *locations, tables=awkward):
        flags = [f"--{name}={(folder / name).path}" for name in locations]
        assert main([*command.split(), f"--input={tables}", *flags]) == 0

    return run_command


@pytest.fixture
def query(run, spark, folder):
    """Return a function that runs a query against the test's review folder and reads its result."""

    def run_query(arguments):
        output_path = (folder / "results").next_version().path
        run(f"query {arguments} --output={output_path}", "review")
        return spark.read.parquet(output_path)

    return run_query


def test_end_to_end_from_training_to_review(
    run, query, folder, awkward, tmp_path_factory
):
    run("export-resources", "resources")
    run("train", "model")
    run("annotate --batch-size 20", "resources", "model", "job")
    scored_df = (
        get_output_table(folder / "job", SCORED_INSTANCES)
        .read()
        .dropna(subset="prediction")
    )
    assert_same_rows(scored_df.select(INSTANCES.names), by_hand.job_output(awkward))
    run("publish", "job", "review")
    mentions = ReviewTables(folder / "review").mentions
    published_df = mentions.read()
    paths_before = mentions.paths()
    assert scored_df.join(
        published_df, ["instance_id", "probability"], "left_anti"
    ).isEmpty()

    # Simulate a later run: all notes are archived and a fictitious reviewer has annotated a new instance.
    instance = (
        published_df.join(scored_df, ["instance_id", "probability"], "left_semi")
        .dropna()
        .first()
    )
    annotation = (
        1,
        instance.instance_id,
        "made-up name",
        "Patient",
        1,
        None,
        datetime(2025, 1, 1, tzinfo=UTC),
    )
    label_codes = [tuple(row.values()) for row in read_table(awkward, "label_codes")]
    updated_tables = {"instance_saves": [annotation], "label_codes": label_codes}
    updated_tables = write_tables(tmp_path_factory.mktemp("later"), updated_tables)
    run("annotate", "resources", "model", "job")
    run("publish", "job", "review", tables=updated_tables)
    assert mentions.paths() == paths_before
    run("save-annotations", "review", tables=updated_tables)
    reviewed_df = query("instance_review_sheet --unfiltered").filter(
        "status = 'Reviewed'"
    )
    reviewed_ids_df = reviewed_df.select("instance_id", "patient_id").distinct()
    assert_same_rows(reviewed_ids_df, [(instance.instance_id, instance.patient_id)])
    lookup_flags = f"--pick-patient-id {instance.patient_id} --pick-instance-id {instance.instance_id}"
    drill_down_df = query(
        f"drill_down --category1 {instance.category1} --probability 0 1 {lookup_flags}"
    )
    assert_same_rows(
        drill_down_df.filter("in_filter").select("snippet"), [(instance.snippet,)]
    )
    with pytest.raises(SystemExit, match="confusion_matrix takes no filters"):
        query("confusion_matrix --prediction Patient")


def test_scored_stream_output_is_published_incrementally(run, folder, data, awkward):
    run("export-resources", "resources")
    unpack_model(data["model_files"], folder / "model")
    mentions = ReviewTables(folder / "review").mentions.create_if_absent()
    for batch_no in (0, 1):
        paths_before = mentions.paths()
        batch_df = data["notes"].filter(f"pmod(note_id, 2) = {batch_no}")
        batch_df.write.parquet(f"{folder.path}/inbox/{batch_no}")
        run("stream", "resources", "inbox", "job", "model")
        run("publish", "job", "review")
        assert paths_before.items() < mentions.paths().items()
    patient_by_note = {
        note["note_id"]: note["patient_id"] for note in by_hand.notes(awkward)
    }
    expected = {
        (row[0], patient_by_note[row[1]], row[-3])
        for row in by_hand.job_output(awkward)
    }
    assert_same_rows(
        mentions.read().select("instance_id", "patient_id", "category1"), expected
    )


def test_query_supports_custom_cohort_categories(query, spark, folder):
    mention_rows = [("1_0_3", "77", "quov", "Quovian", "Patient", 0.9, None)]
    ReviewTables(folder / "review").mentions.replace(
        make_input_df(spark, "mentions", mention_rows)
    )
    cohort = {"categories": ["Quovian"], "form_columns": {}, "other_answers": {}}
    path = folder.write_file("cohort.json", json.dumps(cohort))
    result_df = query(f"newly_identified_patients --cohort {path}")
    assert_same_rows(result_df, [("77", 1, "Quovian", 0.9, "no_record")])


def test_streamed_output_without_scores_cannot_be_published(run, folder, data, awkward):
    data["notes"].write.parquet((folder / "inbox").path)
    run("export-resources", "resources")
    run("stream", "resources", "inbox", "job")
    assert_same_rows(
        get_output_table(folder / "job", INSTANCES).read(), by_hand.job_output(awkward)
    )
    with pytest.raises(ValueError, match="prediction should be string but is missing"):
        run("publish", "job", "review")


def test_save_annotations_writes_and_registers_tables(run, spark, folder, awkward):
    run("save-annotations --corrections --catalog", "review")
    tables = AnnotationTables(folder / "review")
    assert not tables.instances.read().isEmpty()
    assert_matches_sql(tables.patients.read(), VALID_PATIENT_SAVES, awkward)
    assert_same_rows(
        spark.table("review_annotations.patient_annotations"), tables.patients.read()
    )


def test_load_workbook_creates_catalog_table(spark, folder, data):
    write_csv(data["structured_origins"], f"{folder.path}/structured_origins.csv")
    assert (
        main(
            [
                "load-workbook",
                "--workbook",
                folder.path,
                "--review",
                f"{folder.path}/out",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.table("review_data.structured_origins"), data["structured_origins"]
    )


def test_query_result_is_written_as_parquet(run, spark, folder, awkward):
    run("query patient_category_pivot", "output")
    assert_matches_sql(
        spark.read.parquet((folder / "output").path), CATEGORY_PIVOT, awkward
    )


def test_all_queries_have_docstrings():
    assert {"term_matches", "facet_choices"} < QUERIES.keys()
    assert all(query.__doc__ for query in QUERIES.values())
