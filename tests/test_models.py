"""Test training, scoring and calibration against held-out examples and brute-force references."""

import hashlib
import logging
import math
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from chartsift.jobs.cohort import assess_patients
from chartsift.jobs.training import Trainer
from chartsift.models import training as training_loop
from chartsift.models.calibration import Calibration
from chartsift.models.classifier import LEARNER, Classifier
from chartsift.models.descent import log_softmax
from chartsift.models.features import N_FEATURES, with_features
from chartsift.models.supplied import OnnxModel
from chartsift.models.training import INITIAL_CONFIG, Schedule, Training, train
from chartsift.plans import batch, cohort, quality, training
from chartsift.plans.annotations_sql import LATEST_ANNOTATIONS
from chartsift.plans.origins import ISLAND_COHORT
from chartsift.plans.training_sql import EXAMPLE_LABELS, EXAMPLE_SPLIT
from tests import by_hand
from tests.awkward_tables import CLASSES, TEMPLATES, render_marked_text
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_table,
    to_tuples,
    run_sql,
)

HOLDOUT_SQL = f"""
    SELECT example_id, label FROM ({EXAMPLE_LABELS})
    WHERE example_set = 'holdout' AND status = 'usable'"""
TEST_SPLIT_SQL = (
    f"SELECT example_id, label FROM ({EXAMPLE_SPLIT}) WHERE split_name = 'test'"
)
# Synthetic edge-case contexts that a classifier must handle.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n",
    "no marker",
    "[TERM]",
    "[/TERM] a [TERM]",
    "🙂 " * 300 + "[TERM] x",
)


def accuracy(rows, prediction_column="predicted", truth="label"):
    return mean(row[prediction_column] == row[truth] for row in rows)


def make_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


@pytest.mark.parametrize(
    ("query", "examples"),
    [
        (training.train_initial_classifier, TEST_SPLIT_SQL),
        (training.train_final_classifier, HOLDOUT_SQL),
    ],
    ids=["initial", "final"],
)
def test_held_out_accuracy(spark, sample, query, examples, caplog):
    with caplog.at_level(logging.INFO, "chartsift"):
        rows = query(spark, sample).collect()
    assert_same_rows([row[:2] for row in rows], run_sql(examples, sample))
    assert all(0.125 <= row.probability <= 1 for row in rows)
    assert accuracy(rows) >= 0.8
    assert "split sizes" in caplog.text and "weighted avg" in caplog.text


def test_early_stopping_after_three_epochs_without_improvement(spark, sample):
    history = sorted(training.early_stopping_history(spark, sample).collect())
    losses = [epoch.valid_loss for epoch in history]
    best_epoch = losses.index(min(losses)) + 1
    assert [epoch.round_no for epoch in history] == list(
        range(1, min(best_epoch + 3, 50) + 1)
    )
    assert [epoch.round_no for epoch in history if epoch.is_best] == [best_epoch]
    assert min(losses) < 1
    split_sizes = Counter(run_sql(EXAMPLE_SPLIT, sample)["split_name"].to_pylist())
    assert {epoch[1:3] for epoch in history} == {
        (split_sizes["train"], split_sizes["valid"])
    }


def test_equal_loss_does_not_count_as_improvement():
    run = Training(Schedule((1,), patience=2), np.zeros(1), np.zeros(1))
    for loss in (3.0, 4.0, 2.0, 2.0, 2.5):
        assert not run.is_over
        run.record(0.0, loss)
    assert run.is_over and run.best_epoch == 3


def test_saved_model_uses_best_epoch_weights(spark, sample_data, folder):
    trainer = Trainer(sample_data["adjudications"], sample_data.codes())
    best_epoch = trainer.train(INITIAL_CONFIG, folder.path).filter("is_best").first()
    weights = Classifier.load(spark, folder.path).weights
    for split_name, reported_loss in (
        ("train", best_epoch.train_loss),
        ("valid", best_epoch.valid_loss),
    ):
        examples = with_features(
            trainer.split.part(split_name), "example_text"
        ).collect()
        scores = log_softmax(
            np.array([weights[row.inputs].sum(axis=0) for row in examples])
        )
        loss = -mean(score[row.label] for score, row in zip(scores, examples))
        assert loss == pytest.approx(reported_loss, rel=1e-4)


def test_shard_averaging_matches_with_and_without_tree_aggregation(
    data, codes, monkeypatch
):
    split = Trainer(data["adjudications"], codes).split
    split_dfs = [
        with_features(split.part(name), "example_text") for name in ("train", "valid")
    ]
    initial_weights = np.zeros((N_FEATURES, 8), np.float32)
    config = Schedule((1,) * 8, 2, max_epochs=2)
    (flat_run,) = train(LEARNER, initial_weights, *split_dfs, [config], n_shards=5)
    monkeypatch.setattr(training_loop, "REPORTS_PER_MERGE", 2)
    (tree_run,) = train(LEARNER, initial_weights, *split_dfs, [config], n_shards=5)
    assert flat_run.valid_losses[1] < flat_run.valid_losses[0] < math.log(8)
    np.testing.assert_allclose(tree_run.best, flat_run.best, atol=1e-5)


def test_class_weights_change_predictions_for_ambiguous_examples(spark, codes):
    text = render_marked_text("Made-up doubtful {} case.", "Quov")
    rows = [(i, text, CLASSES[i % 3 == 0], "develop") for i in range(600)]
    schema = "example_id bigint, example_text string, adjudication string, example_set string"
    trainer = Trainer(spark.createDataFrame(rows, schema), codes)
    counts_df = trainer.compare_weightings(
        {"none": [1] * 8, "heavy": INITIAL_CONFIG.class_weights}
    )
    predicted_df = counts_df.filter("n_predicted > 0").select("weighting", "label")
    assert_same_rows(predicted_df, [("none", 0), ("heavy", 1)])


def test_weightings_are_compared_on_the_same_examples(spark, sample):
    support = Counter(run_sql(TEST_SPLIT_SQL, sample)["label"].to_pylist())
    rows = sorted(training.compare_class_weights(spark, sample).collect())
    by_weighting = by_hand.group_by(rows, lambda row: row.weighting)
    assert set(by_weighting) == {"none", "initial", "final"}
    for class_rows in by_weighting.values():
        assert [row.support for row in class_rows] == [
            support[label] for label in range(8)
        ]
        assert sum(row.n_predicted for row in class_rows) == support.total()
        assert sum(row.n_correct for row in class_rows) >= 0.8 * support.total()


def test_retraining_adds_one_example_per_annotated_snippet(spark, sample):
    added_sql = f"""
        FROM ({LATEST_ANNOTATIONS}) WHERE class_no IS NOT NULL
        AND instance_id IN (SELECT instance_id FROM mentions WHERE snippet IS NOT NULL)"""
    rows = training.retrain_with_reviews(spark, sample).collect()
    assert_same_rows([row[:2] for row in rows], run_sql(HOLDOUT_SQL, sample))
    assert {row.n_added for row in rows} == {len(run_sql(added_sql, sample))}
    assert (
        min(accuracy(rows, "predicted_before"), accuracy(rows, "predicted_after"))
        >= 0.8
    )


def test_rescoring_covers_every_snippet_and_mostly_matches_stored_predictions(
    spark, sample
):
    rows = training.rescore_mentions(spark, sample).collect()
    stored_sql = "SELECT DISTINCT instance_id, snippet, prediction FROM mentions WHERE snippet NOT NULL"
    assert_same_rows([row[:3] for row in rows], run_sql(stored_sql, sample))
    assert all(
        row.changed == (row.new_prediction != row.old_prediction) for row in rows
    )
    assert accuracy(rows, "new_prediction", "old_prediction") >= 0.7


def test_unusable_examples_are_quarantined(data, codes, folder, awkward):
    quarantined_df = (
        Trainer(data["adjudications"], codes)
        .set_aside(folder)
        .select("example_id", "status")
    )
    unusable_sql = (
        f"SELECT example_id, status FROM ({EXAMPLE_LABELS}) WHERE status != 'usable'"
    )
    assert_same_rows(quarantined_df, run_sql(unusable_sql, awkward))


def test_classifier_uses_context_and_handles_edge_case_texts(spark, classifier):
    texts = [
        *(render_marked_text(template, "Unheardof") for template in TEMPLATES),
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(classifier.score(make_texts_df(spark, texts), "text").collect())
    assert tuple(row.prediction for row in rows[:8]) == CLASSES
    assert all(
        row.prediction in CLASSES and 0.125 <= row.probability <= 1 for row in rows
    )


@pytest.mark.parametrize(
    "layout",
    [
        "{} " + "filler " * 20 + "[TERM] Quov [/TERM] today.",
        "{} by Dr. [TERM] Quov [/TERM] today.",
        "In [TERM] {} [/TERM] today.",
        "[TERM] Quov [/TERM] here. " + "filler " * 251 + "{}",
    ],
    ids=["far before", "before a title", "the term", "token 256"],
)
def test_cue_word_determines_prediction_at_any_position(spark, codes, folder, layout):
    texts = [layout.format(cue) for cue in ("Denied", "Confirmed")]
    rows = [(i, texts[i % 2], CLASSES[i % 2], "develop") for i in range(400)]
    trainer = Trainer(make_input_df(spark, "adjudications", rows), codes)
    trainer.train(Schedule((1,) * 8, patience=2, max_epochs=5), folder.path)
    scored_df = Classifier.load(spark, folder.path).predict(
        make_texts_df(spark, texts), "text"
    )
    assert_same_rows(scored_df.select("id", "predicted"), [(0, 0), (1, 1)])


def test_tokens_beyond_input_limit_are_ignored(spark, classifier):
    texts = [
        "word " * 256 + render_marked_text(template, "Quov") for template in TEMPLATES
    ]
    scored_df = classifier.predict(make_texts_df(spark, texts), "text")
    assert scored_df.select("predicted", "probability").distinct().count() == 1


def test_loading_missing_model_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        Classifier.load(spark, folder.path)


def test_end_to_end_job_scores_every_extracted_row(spark, awkward):
    rows = batch.annotate_and_score_notes(spark, awkward).collect()
    assert_same_rows([row[:-2] for row in rows], by_hand.job_output(awkward))
    assert all(
        row.prediction in CLASSES and 0.125 <= row.probability <= 1 for row in rows
    )
    predictions = {(row.marker_context, *row[-2:]) for row in rows}
    assert len(predictions) == len({row.marker_context for row in rows})


def test_published_table_contains_existing_and_new_rows(spark, data, awkward):
    patient_by_note = {
        note["note_id"]: note["patient_id"] for note in by_hand.notes(awkward)
    }
    output = by_hand.job_output(awkward)
    new_rows = {
        (instance_id, patient_by_note[note_id], term, category, snippet)
        for instance_id, note_id, _, term, *_, snippet, category, _, _ in output
    }
    published_df = batch.publish_review_table(spark, awkward)
    assert_same_rows(
        published_df.filter("is_new").drop("prediction", "probability", "is_new"),
        new_rows,
    )
    unchanged_df = data["mentions"].filter(
        ~col("instance_id").isin({row[0] for row in new_rows})
    )
    assert_same_rows(published_df.filter("NOT is_new").drop("is_new"), unchanged_df)


def assert_matches_unbatched_scores(rows, text_column, data_dir):
    labels, scores = zip(
        *(by_hand.supplied_verdict(data_dir, row[text_column] or "") for row in rows)
    )
    assert tuple(row.prediction for row in rows) == labels
    assert tuple(row.probability for row in rows) == pytest.approx(scores, rel=1e-5)


def test_onnx_model_scores_every_instance(spark, sample):
    rows = training.score_with_supplied_model(spark, sample).collect()
    expected = [
        inst.values("instance_id", "marker_context")
        for inst in by_hand.instances(sample)
    ]
    assert_same_rows([(row.instance_id, row.marker_context) for row in rows], expected)
    assert_matches_unbatched_scores(rows, "marker_context", sample)


@pytest.mark.usefixtures("as_if_large")
def test_onnx_model_handles_edge_case_duplicate_and_overlong_texts(
    spark, data, awkward
):
    texts = [
        *EDGE_CASE_TEXTS,
        "Born in " * 400,
        *[render_marked_text(TEMPLATES[1], "Quov")] * 50,
    ]
    model = OnnxModel(spark, training.unpack_warehouse_model(data), CLASSES)
    rows = sorted(model.score(make_texts_df(spark, texts), "text").collect())
    assert [row.text for row in rows] == texts
    assert_matches_unbatched_scores(rows, "text", awkward)


@pytest.mark.usefixtures("as_if_large")
def test_calibration_matches_isotonic_regression(spark, any_tables):
    annotations = run_sql(LATEST_ANNOTATIONS, any_tables)
    affirmed = dict(to_tuples(annotations.select(["instance_id", "affirmed"])))
    instance_scores = {
        (row["instance_id"], row["probability"])
        for row in read_table(any_tables, "mentions")
        if row["probability"] is not None and 0 <= row["probability"] <= 1
    }
    points = sorted(
        (score, affirmed[key]) for key, score in instance_scores if key in affirmed
    )
    blocks = []
    for score, tied_points in by_hand.group_by(points, lambda point: point[0]).items():
        blocks.append((score, [target for _, target in tied_points]))
        while len(blocks) > 1 and mean(blocks[-2][1]) > mean(blocks[-1][1]):
            blocks[-2][1].extend(blocks.pop()[1])
    steps = [(score, float(mean(targets))) for score, targets in blocks] or [(0, None)]
    expected = [
        (
            key,
            score,
            key in affirmed,
            max((s for s in steps if s[0] <= score), default=steps[0])[1],
        )
        for key, score in instance_scores
    ]
    assert_same_rows(quality.calibrate_probabilities(spark, any_tables), expected)


def test_calibration_save_load_round_trip(spark, folder):
    calibration = Calibration([(0.1, 1 / 3), (0.7, 0.9)])
    calibration.save(spark, folder.path)
    assert Calibration.load(spark, folder.path) == calibration


def test_assessment_model_beats_majority_baseline_on_held_out_patients(
    spark, large_sample
):
    rows = cohort.patient_assessment_model(spark, large_sample).collect()
    patients_sql = (
        "SELECT DISTINCT patient_id FROM mentions WHERE patient_id IS NOT NULL"
    )
    assert_same_rows([row[:1] for row in rows], run_sql(patients_sql, large_sample))
    labelled_rows = [row for row in rows if row.assessment is not None]
    test_rows = [
        row
        for row in labelled_rows
        if hashlib.md5(row.patient_id.encode()).hexdigest() < "4"
    ]
    assert test_rows == [row for row in rows if row.split_name == "test"]
    majority_baseline = max(
        Counter(row.assessment for row in test_rows).values()
    ) / len(test_rows)
    assert accuracy(test_rows, truth="assessment") >= max(
        0.55, majority_baseline + 0.05
    )


@pytest.mark.parametrize(
    ("seen", "proposal"), [("Unclear", ("Unclear", 1.0)), ("", (None, None))]
)
def test_assessment_model_handles_one_or_zero_training_classes(
    data, codes, folder, seen, proposal
):
    saves_df = data["patient_saves"].filter(col("assessment") == seen)
    input_dfs = data["mentions"], data["structured_origins"], saves_df
    predictions_df = assess_patients(*input_dfs, codes, ISLAND_COHORT, folder)
    assert_same_rows(
        predictions_df.select("predicted", "probability").distinct(), [proposal]
    )


@pytest.mark.parametrize(
    "query",
    [
        batch.annotate_and_score_notes,
        training.train_initial_classifier,
        training.retrain_with_reviews,
        training.score_with_supplied_model,
        cohort.notes_to_reviewed_cohort,
        batch.maintain_stored_results,
        cohort.patient_assessment_model,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()
