"""Test the end-to-end review loop and store maintenance against reference implementations."""

import pytest

from chartsift.jobs.batch import get_output_table
from chartsift.jobs.review_loop import deliver_cohort, maintain_stores
from chartsift.jobs.review_store import ReviewTables
from chartsift.plans import batch, cohort
from chartsift.plans.annotations_sql import LATEST_ANNOTATIONS, VALID_PATIENT_SAVES
from chartsift.plans.batch_sql import MASTER_LEDGER, NOTE_STATES
from chartsift.plans.origins import ISLAND_COHORT
from chartsift.plans.review_sql import RECATEGORIZED_MENTIONS, ROW_VALIDATION_RESULTS
from chartsift.plans.training import unpack_warehouse_model
from chartsift.sources.schemas import MENTIONS, SCORED_INSTANCES, WAREHOUSE_TABLES
from chartsift.sources.stores import Stores, ledger_table
from tests import by_hand
from tests.support import assert_same_rows, read_table, to_tuples, run_sql, write_tables


@pytest.fixture
def changed_copy(tmp_path_factory):
    def copy_tables(data_dir, **overrides):
        names = WAREHOUSE_TABLES.keys() - overrides.keys()
        base = {
            name: [tuple(row.values()) for row in read_table(data_dir, name)]
            for name in names
        }
        return write_tables(tmp_path_factory.mktemp("changed"), base | overrides)

    return copy_tables


def reference_cohort(data_dir):
    patient_by_note = {
        note["note_id"]: note["patient_id"] for note in by_hand.notes(data_dir)
    }
    new_rows = [
        (
            key,
            patient_by_note[note_id],
            category,
            by_hand.supplied_verdict(data_dir, snippet)[0],
        )
        for key, note_id, *_, snippet, category, _, _ in by_hand.job_output(data_dir)
    ]
    new_ids = {row[0] for row in new_rows}
    mentions_sql = "SELECT instance_id, patient_id, category1, prediction FROM mentions"
    rows = new_rows + [
        row
        for row in to_tuples(run_sql(mentions_sql, data_dir))
        if row[0] not in new_ids
    ]
    annotations = run_sql(LATEST_ANNOTATIONS, data_dir)
    labels = dict(to_tuples(annotations.select(["instance_id", "class_no"])))
    stated_codes = (
        "SELECT code_value FROM label_codes WHERE code_list = 'class' AND class_no = 1"
    )
    stated_codes = to_tuples(run_sql(stated_codes, data_dir))
    evidence = {}
    for key, patient_id, category, prediction in rows:
        is_stated = labels[key] == 1 if key in labels else (prediction,) in stated_codes
        if (
            is_stated
            and patient_id is not None
            and category in ISLAND_COHORT.categories
        ):
            evidence.setdefault(patient_id, set()).add(key)
    structured_patient_ids = {
        row["patient_id"]
        for row in read_table(data_dir, "structured_origins")
        if any(
            (row[f"strc_{name}"] or 0) > 0
            for name in ("islander", "eastreach", "northreach")
        )
    }
    sorted_saves = run_sql(
        f"FROM ({VALID_PATIENT_SAVES}) ORDER BY saved_at, save_id", data_dir
    )
    assessments = dict(to_tuples(sorted_saves.select(["patient_id", "assessment"])))
    return [
        (
            key,
            len(ids),
            len(ids & new_ids),
            len(ids & {*labels}),
            key in structured_patient_ids,
            assessments.get(key),
        )
        for key, ids in evidence.items()
    ]


def get_reloaded_ids(data_dir):
    reloaded = run_sql(f"FROM ({NOTE_STATES}) WHERE note_state = 'reloaded'", data_dir)
    return set(reloaded["note_id"].to_pylist())


def test_reviewed_cohort_matches_reference(spark, sample):
    assert_same_rows(
        cohort.notes_to_reviewed_cohort(spark, sample), reference_cohort(sample)
    )


def test_maintenance_matches_stepwise_reference(spark, sample, changed_copy):
    reloaded_ids = set(map(str, get_reloaded_ids(sample)))
    rows = [tuple(row.values()) for row in read_table(sample, "mentions")]
    stale_row = f"{min(reloaded_ids)}_0_1", *rows[0][1:]
    input_dir = changed_copy(sample, mentions=[*rows, stale_row])
    rows += [
        (
            *instance.values("instance_id", "patient_id", "norm_term"),
            None,
            *prediction,
            instance.marker_context,
        )
        for instance in by_hand.instances(sample)
        if str(instance.note_id) in reloaded_ids
        for prediction in [by_hand.supplied_verdict(sample, instance.marker_context)]
    ]
    rows = run_sql(RECATEGORIZED_MENTIONS, changed_copy(sample, mentions=rows))
    rows = run_sql(
        ROW_VALIDATION_RESULTS,
        changed_copy(sample, mentions=to_tuples(rows.drop("changed"))),
    )
    entries = run_sql(MASTER_LEDGER, sample).to_pylist()
    entries += [
        note for note in by_hand.notes(sample) if str(note["note_id"]) in reloaded_ids
    ]
    etl_dates = {str(entry["note_id"]): entry["etl_date"] for entry in entries}
    validated_rows = to_tuples(rows.select([*MENTIONS.names, "verdict"]))
    expected = [(*row, etl_dates.get(row[0].split("_")[0])) for row in validated_rows]
    assert_same_rows(batch.maintain_stored_results(spark, input_dir), expected)


def test_delivery_and_maintenance_are_idempotent(
    spark, awkward, data, lexicon, folder, changed_copy
):
    stores = Stores(awkward, (folder / "review").path, (folder / "job").path)
    resources = (lexicon, unpack_warehouse_model(data))
    review = ReviewTables(folder / "review")
    with pytest.raises(FileNotFoundError):
        maintain_stores(spark, stores, *resources)
    stores_without_notes = stores._replace(input_dir=changed_copy(awkward, notes=[]))
    for source in (stores, stores_without_notes):
        cohort_df = deliver_cohort(spark, source, *resources, ISLAND_COHORT)
        assert_same_rows(cohort_df, reference_cohort(awkward))

    change_counts = maintain_stores(spark, stores, *resources)
    assert all(change_counts.values()) and change_counts["reloaded_notes"] == len(
        get_reloaded_ids(awkward)
    )
    output = get_output_table(folder / "job", SCORED_INSTANCES)
    tables = review.mentions, review.quarantine, ledger_table(folder / "job"), output
    snapshots = [table.read() for table in tables]
    assert not any(maintain_stores(spark, stores, *resources).values())
    deliver_cohort(spark, stores, *resources, ISLAND_COHORT)
    for table, snapshot_df in zip(tables, snapshots):
        assert len(table.paths()) == 1
        assert_same_rows(table.read(), snapshot_df)
