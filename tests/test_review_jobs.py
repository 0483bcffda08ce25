"""Test initial runs and reruns of the jobs that modify the review and annotation tables."""

import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from chartsift.jobs.review_files import (
    profile_columns,
    load_workbook,
    read_review_status,
)
from chartsift.jobs.review_store import AnnotationTables, ReviewTables
from chartsift.operators.facets import FacetFilter
from chartsift.operators.review_sheets import (
    EvidenceSelection,
    drill_down,
    paginate_snippets,
)
from chartsift.plans.annotations_sql import LATEST_ANNOTATIONS, VALID_PATIENT_SAVES
from chartsift.sources.csv_files import write_csv
from chartsift.sources.schemas import INSTANCE_SAVES, MENTIONS
from tests.awkward_tables import HOT_PATIENT
from tests.support import assert_matches_sql, assert_same_rows, make_input_df, run_sql


def make_save_request(save_id, day):
    return (
        save_id,
        "1_0_4",
        "made-up name",
        "Patient",
        1,
        None,
        datetime(2024, 7, day, tzinfo=UTC),
    )


def test_insert_is_idempotent_and_persists_rejected_requests(folder, data, codes):
    tables = AnnotationTables(folder)
    outcomes_df = tables.insert_instances(data["instance_saves"], codes)
    assert_same_rows(
        tables.insert_instances(data["instance_saves"], codes), outcomes_df
    )
    tables.create_if_absent()
    assert_same_rows(
        tables.instances.read(),
        outcomes_df.filter("outcome = 'stored'").drop("outcome"),
    )
    assert_same_rows(
        tables.refused_instances.read(), outcomes_df.filter("outcome != 'stored'")
    )


def test_insert_rejects_earlier_request_when_annotation_exists(spark, folder, codes):
    tables = AnnotationTables(folder)
    stored_request = make_save_request(2, 9)
    earlier_request = make_save_request(1, 3)
    tables.insert_instances(
        make_input_df(spark, "instance_saves", [stored_request]), codes
    )
    outcomes_df = tables.insert_instances(
        make_input_df(spark, "instance_saves", [earlier_request]), codes
    )
    assert_same_rows(outcomes_df, [(*earlier_request, "already_saved")])
    assert_same_rows(tables.instances.read(), [stored_request])


def test_upsert_keeps_latest_request_regardless_of_load_order(
    folder, data, codes, awkward
):
    tables = AnnotationTables(folder)
    saves_df = data["instance_saves"]
    is_recent = col("saved_at") > datetime(2024, 2, 15, tzinfo=UTC)
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        tables.upsert_instances(saves_df.filter(batch_filter), codes)
    expected = run_sql(LATEST_ANNOTATIONS, awkward).select(INSTANCE_SAVES.names)
    assert_same_rows(tables.instances.read(), expected)
    rejected_df = tables.refused_instances.read()
    assert 0 < rejected_df.count() == rejected_df.select("save_id").distinct().count()


def test_each_patient_annotation_is_stored_or_rejected_exactly_once(
    folder, data, codes, awkward
):
    tables = AnnotationTables(folder)
    saves_df = data["patient_saves"]
    for _ in range(2):
        stored_df = tables.append_patients(saves_df, codes)
    assert_matches_sql(stored_df, VALID_PATIENT_SAVES, awkward)
    assert_same_rows(
        stored_df.union(tables.refused_patients.read().drop("outcome")),
        saves_df.distinct(),
    )


def test_publish_upserts_by_instance_id_and_is_idempotent(spark, folder, data):
    unchanged_row = "7_0_3", "07", "quov", None, "Other", 0.5, "made-up snippet"
    stale_row = "1_0_3", "99", "quov", "Broad", "Other", 0.5, "made-up old snippet"
    tables = ReviewTables(folder)
    tables.mentions.create_if_absent(
        make_input_df(spark, "mentions", [unchanged_row, unchanged_row, stale_row])
    )
    term_map = data.term_map()
    scored_df = spark.createDataFrame(
        [("1_0_3", "01", "quov", "Islander", "Patient", 0.9, "made-up new snippet")]
        * 2,
        "instance_id string, patient_id string, norm_term string, category1 string,"
        "prediction string, probability double, marker_context string",
    )
    new_row = "1_0_3", "01", "quov", "Islander", "Patient", 0.9, "made-up new snippet"
    for _ in range(2):
        assert_same_rows(
            tables.publish(scored_df, term_map),
            [(*unchanged_row, False)] * 2 + [(*new_row, True)],
        )
    paths_before = tables.mentions.paths()
    published_df = tables.publish(
        scored_df.withColumn("instance_id", lit("1_5_8")), term_map
    )
    assert_same_rows(
        published_df,
        [(*unchanged_row, False)] * 2
        + [(*new_row, False), ("1_5_8", *new_row[1:], True)],
    )
    assert_same_rows(tables.mentions.read(), published_df.drop("is_new"))
    assert paths_before.items() < tables.mentions.paths().items()
    with pytest.raises(ValueError, match="prediction should be string but is missing"):
        tables.publish(scored_df.drop("prediction"), term_map)


def test_recategorize_is_idempotent(folder, data):
    tables = ReviewTables(folder)
    tables.mentions.create_if_absent(data["mentions"])
    first_run_df = tables.recategorize(data.term_map())
    assert not first_run_df.filter("changed").isEmpty()
    second_run_df = tables.recategorize(data.term_map())
    assert_same_rows(second_run_df, first_run_df.withColumn("changed", lit(False)))


def test_repair_routes_each_distinct_row_to_mentions_or_quarantine(folder, data, codes):
    tables = ReviewTables(folder)
    validation_df = tables.repair(data["mentions"], data["patients"], codes)
    valid_df = tables.mentions.read()
    quarantined_df = tables.quarantine.read()
    assert_same_rows(
        valid_df, validation_df.filter("verdict = 'ok'").select(MENTIONS.names)
    )
    assert_same_rows(
        valid_df.union(quarantined_df.drop("verdict")), data["mentions"].distinct()
    )


def test_workbook_load_overwrites_previous_load(spark, folder, data):
    prefix = f"test_{uuid.uuid4().hex}"
    workbook = folder / "workbook"
    for patients_df in (data["patients"].limit(2), data["patients"]):
        write_csv(patients_df, f"{workbook.path}/patients.csv")
        assert list(load_workbook(workbook, folder / "store", prefix)) == ["patients"]
        assert_same_rows(spark.table(f"{prefix}_data.patients"), patients_df)
    assert spark.table(f"{prefix}_annotations.instance_annotations").isEmpty()
    workbook.write_file("surprise.csv", "a,b\n")
    with pytest.raises(ValueError, match="surprise"):
        load_workbook(workbook, folder / "store", prefix)


def test_column_profile(spark):
    rows = [("é🙂", 0.0), ("é🙂", -0.0), ("", None), (None, 1.5)]
    df = spark.createDataFrame(rows, "text string, score double")
    assert_same_rows(
        profile_columns({"some": df, "none": df.limit(0)}),
        [
            ("some", "text", 4, 1, 2, 4),
            ("some", "score", 4, 1, 2, None),
            ("none", "text", 0, 0, 0, 0),
            ("none", "score", 0, 0, 0, None),
        ],
    )


def test_missing_review_file_defaults_level_to_unreviewed(spark, folder):
    mentions_df = make_input_df(
        spark, "mentions", [(key, "01", *[None] * 5) for key in ("1_0_4", "2_0_4")]
    )
    reviews_path = write_csv(
        make_input_df(spark, "instance_saves", [make_save_request(1, 1)] * 2),
        folder.path,
    )
    assert_same_rows(
        read_review_status(
            spark, mentions_df, reviews_path, f"{folder.path}/absent.csv"
        ),
        [
            ("instance", "1_0_4", "Reviewed"),
            ("instance", "2_0_4", "Unreviewed"),
            ("patient", "01", "Unreviewed"),
        ],
    )


def test_drill_down_page_matches_paginate_snippets(data):
    group_key = HOT_PATIENT, "Eastreach", "Patient"
    pages = sorted(
        page
        for page in paginate_snippets(data["mentions"]).collect()
        if page[:3] == group_key
    )
    for page in (pages[0], pages[1], pages[-1]):
        page_df = drill_down(
            data["mentions"],
            FacetFilter(),
            EvidenceSelection(*group_key, page_no=page.page_no),
        )
        assert (
            "<hr>".join(row.snippet for row in sorted(page_df.collect()))
            == page.page_text
        )
    out_of_range = EvidenceSelection(*group_key, page_no=len(pages) + 1)
    assert drill_down(data["mentions"], FacetFilter(), out_of_range).isEmpty()


def test_selection_filters_rows_without_changing_values(data):
    filters = FacetFilter(category1=["Eastreach"], probability=(0.5, 1.0))
    all_rows = drill_down(data["mentions"], filters).collect()
    example = max(row for row in all_rows if row.category1 != "Eastreach")
    for column in ("patient_id", "category1", "prediction", "instance_id", "page_no"):
        selected_df = drill_down(
            data["mentions"], filters, EvidenceSelection(**{column: example[column]})
        )
        assert_same_rows(
            selected_df, [row for row in all_rows if row[column] == example[column]]
        )


def test_unset_filter_keeps_all_rows(data):
    assert_same_rows(FacetFilter().apply(data["mentions"]), data["mentions"])
    with pytest.raises(TypeError):
        FacetFilter(category1="Eastreach")
