"""Training data preparation, classifier training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartsift.jobs.annotate import load_scorer
from chartsift.jobs.training import Trainer, evaluate, log_quality
from chartsift.models.classifier import Classifier
from chartsift.models.scoring import rescore_snippets
from chartsift.models.supplied import unpack_model
from chartsift.models.training import FINAL_CONFIG, INITIAL_CONFIG, Schedule
from chartsift.operators import examples
from chartsift.operators.codes import N_CLASSES
from chartsift.operators.contexts import build_instance_contexts
from chartsift.operators.examples import TEST
from chartsift.sources.csv_files import write_csv
from chartsift.sources.stores import Source
from chartsift.sources.tables import Table
from chartsift.sources.workspace import checkpoint_dataframe, new_work_folder
from chartsift.warehouse import TERMS, Warehouse

CLASS_WEIGHT_SCHEMES = {
    "none": (1,) * N_CLASSES,
    "initial": INITIAL_CONFIG.class_weights,
    "final": FINAL_CONFIG.class_weights,
}


def training_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each example from its adjudication and report whether it is usable for training."""
    warehouse = Warehouse(spark, source)
    labeled_examples = examples.label_examples(
        warehouse["adjudications"], warehouse.codes()
    )
    return labeled_examples.select(
        "example_id", "example_set", "label", "class_name", "status"
    )


def training_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split usable development examples 60/20/20 into deterministic train/validation/test sets."""
    warehouse = Warehouse(spark, source)
    labeled_examples = examples.label_examples(
        warehouse["adjudications"], warehouse.codes()
    )
    usable_examples = examples.filter_usable_examples(
        labeled_examples, examples.DEVELOP
    )
    return examples.split_examples(usable_examples.drop("example_text")).rows


def model_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Build each example's classifier input and report whether truncation drops its term."""
    return examples.build_model_inputs(Warehouse(spark, source)["adjudications"])


def train_initial_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Train a classifier with the initial class weights and return its test split predictions."""
    trainer, classifier = _train_from_csv_snapshot(
        Warehouse(spark, source), INITIAL_CONFIG
    )
    return evaluate(classifier, trainer.split.part(TEST), "test split")


def train_final_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Train, save and reload the final classifier and return its holdout predictions."""
    trainer, classifier = _train_from_csv_snapshot(
        Warehouse(spark, source), FINAL_CONFIG
    )
    return evaluate(classifier, trainer.holdout(), "holdout examples")


def early_stopping_history(spark: SparkSession, source: Source) -> DataFrame:
    """Train, save the best epoch's model and return per-epoch training and validation loss."""
    return _create_trainer(Warehouse(spark, source)).train(
        INITIAL_CONFIG, _new_model_path(spark)
    )


def compare_class_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Compare per-class test split metrics for uniform, initial and final class weights."""
    return _create_trainer(Warehouse(spark, source)).compare_weightings(
        CLASS_WEIGHT_SCHEMES
    )


def retrain_with_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return holdout predictions before and after adding review annotations to the training set."""
    warehouse = Warehouse(spark, source)
    work_dir = new_work_folder(spark, "models")
    trainer = _create_trainer(warehouse)
    baseline_dir = (work_dir / "present").path
    trainer.train(FINAL_CONFIG, baseline_dir)
    review_examples = examples.build_examples_from_reviews(
        warehouse["mentions"], warehouse["instance_saves"], trainer.codes
    )
    retrained_dir, n_added = trainer.retrain(
        review_examples, FINAL_CONFIG, work_dir / "retrained"
    )
    model_dirs = {"predicted_before": baseline_dir, "predicted_after": retrained_dir}
    holdout = trainer.holdout().withColumn("n_added", lit(n_added).cast("bigint"))
    for prediction_col, model_dir in model_dirs.items():
        predictions = Classifier.load(spark, model_dir).predict(holdout, "example_text")
        holdout = predictions.select(
            *holdout.columns, col("predicted").alias(prediction_col)
        )
    holdout = checkpoint_dataframe(holdout.drop("example_text"))
    for prediction_col in model_dirs:
        log_quality(
            f"holdout examples, {prediction_col}",
            holdout.withColumnRenamed(prediction_col, "predicted"),
        )
    return holdout


def rescore_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Rescore every snippet with a new classifier and store the old and new predictions."""
    warehouse = Warehouse(spark, source)
    scores = rescore_snippets(
        warehouse["mentions"],
        Classifier.load(spark, train_and_save_final_classifier(warehouse)),
    )
    return Table(new_work_folder(spark, "rescored"), scores.schema).replace(scores)


def score_with_supplied_model(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Score all instances with the model in ``model_dir``, or in ``model_files`` by default."""
    warehouse = Warehouse(spark, source)
    instances = build_instance_contexts(
        warehouse["notes"], warehouse.rules(TERMS)
    ).drop("context")
    return load_scorer(warehouse, model_dir or unpack_warehouse_model(warehouse)).score(
        instances, "marker_context"
    )


def unpack_warehouse_model(warehouse: Warehouse) -> str:
    """Unpack the warehouse's ONNX model into a work directory and return its path."""
    return unpack_model(
        warehouse["model_files"], new_work_folder(warehouse.spark, "model")
    )


def train_and_save_final_classifier(warehouse: Warehouse) -> str:
    """Train the final classifier on the warehouse's examples and return the saved model's path."""
    model_dir = _new_model_path(warehouse.spark)
    _create_trainer(warehouse).train(FINAL_CONFIG, model_dir)
    return model_dir


def _create_trainer(warehouse: Warehouse) -> Trainer:
    return Trainer(warehouse["adjudications"], warehouse.codes())


def _train_from_csv_snapshot(
    warehouse: Warehouse, schedule: Schedule
) -> tuple[Trainer, Classifier]:
    """Train from a CSV snapshot of the examples, stored with the model for reproducibility."""
    work_dir = new_work_folder(warehouse.spark, "training")
    csv_snapshot = write_csv(warehouse["adjudications"], (work_dir / "examples").path)
    trainer = Trainer.from_csv(warehouse.spark, csv_snapshot, warehouse.codes())
    model_dir = (work_dir / "model").path
    trainer.set_aside(work_dir / "unusable")
    trainer.train(schedule, model_dir)
    return trainer, Classifier.load(warehouse.spark, model_dir)


def _new_model_path(spark: SparkSession) -> str:
    return new_work_folder(spark, "model").path
