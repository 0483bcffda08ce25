"""Evaluation of model predictions against human annotations.

A *case* is a row with a true class (``label``) and a predicted class (``predicted``).
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from chartsift.functions.columns import prevent_inlining
from chartsift.functions.markers import word_after_term
from chartsift.functions.measures import safe_divide
from chartsift.operators.annotations import (
    get_latest_annotations,
    get_latest_assessments,
)
from chartsift.operators.codes import IRRELEVANT, N_CLASSES, STATED, CodeLists
from chartsift.operators.facets import SCORED_FILTER
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import FLAG, INT, LONG, build_schema

DOCUMENTED = "Documented"

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
_REPORT_COLUMNS = ("row_name", *_METRIC_COLUMNS, "support")


def build_evaluation_cases(
    mentions: DataFrame, saves: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return one case for each distinct prediction of an annotated instance."""
    return (
        mentions.select("instance_id", "prediction")
        .distinct()
        .join(get_latest_annotations(saves, codes), "instance_id")
        .select(
            col("annotated_class").alias("label"),
            codes.class_no("class", "prediction").alias("predicted"),
        )
        .dropna()
    )


def compute_class_counts(cases: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``support``, ``n_predicted`` and ``n_correct`` per true or predicted ``label``."""
    unpivot_expr = """stack(2,
        label, count, 0L, if(label = predicted, count, 0L),
        predicted, 0L, count, 0L) AS (label, support, n_predicted, n_correct)"""
    return (
        cases.groupBy(*group_cols, "label", "predicted")
        .count()
        .selectExpr(*group_cols, unpivot_expr)
        .groupBy(*group_cols, "label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support", "n_predicted", "n_correct")
            )
        )
    )


def f1_score() -> Column:
    """Return the harmonic mean of precision and recall from :func:`compute_class_counts` output."""
    return safe_divide(2 * col("n_correct"), col("support") + col("n_predicted"))


def build_classification_report(cases: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, then accuracy and macro/weighted means."""
    class_metrics = compute_class_counts(cases).withColumns(
        {
            "row_name": col("label").cast("string"),
            "precision_score": safe_divide("n_correct", "n_predicted"),
            "recall_score": safe_divide("n_correct", "support"),
            "f1_score": f1_score(),
        }
    )
    n_cases = F.sum("support")
    null_score = lit(None).cast("double")

    def build_summary_row(name: str, *scores: Column) -> Column:
        values = lit(name), *scores, n_cases
        return struct(
            *(value.alias(column) for value, column in zip(values, _REPORT_COLUMNS))
        )

    def weighted_mean(metric_col: str) -> Column:
        return safe_divide(F.sum(col(metric_col) * col("support")), n_cases)

    class_rows = sort_array(collect_list(struct(*_REPORT_COLUMNS)))
    summary_rows = array(
        build_summary_row(
            "accuracy", null_score, null_score, safe_divide(F.sum("n_correct"), n_cases)
        ),
        build_summary_row("macro avg", *map(avg, _METRIC_COLUMNS)),
        build_summary_row("weighted avg", *map(weighted_mean, _METRIC_COLUMNS)),
    )
    report = when(n_cases > 0, concat(class_rows, summary_rows))
    return class_metrics.agg(report.alias("report")).select(inline("report"))


def build_confusion_matrix(cases: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Count cases for every pair of true and predicted class, with their share of the true class."""
    cell_schema = build_schema(true_class=INT, predicted_class=INT)
    class_pairs = create_local_dataframe(
        cases.sparkSession, product(range(n_classes), repeat=2), cell_schema
    )
    counts = (
        cases.groupBy("label", "predicted").count().toDF(*cell_schema.names, "n_cases")
    )
    true_class_total = F.sum("n_cases").over(Window.partitionBy("true_class"))
    return (
        class_pairs.join(counts, cell_schema.names, "left")
        .fillna(0)
        .withColumn("share_of_true", safe_divide("n_cases", true_class_total))
    )


def compute_term_precision(
    mentions: DataFrame, saves: DataFrame, codes: CodeLists
) -> DataFrame:
    """Compute reviewed and affirmed counts, coverage and precision per term and prediction."""
    n_instances = count("*")
    n_reviewed = count("affirmed")
    n_affirmed = count_if(col("affirmed") == 1)
    return (
        mentions.select("norm_term", "prediction", "instance_id")
        .distinct()
        .join(get_latest_annotations(saves, codes), "instance_id", "left")
        .groupBy("norm_term", "prediction")
        .agg(
            n_instances.alias("n_instances"),
            n_reviewed.alias("n_reviewed"),
            n_affirmed.alias("n_affirmed"),
            (n_reviewed / n_instances).alias("coverage"),
            try_divide(n_affirmed, n_reviewed).alias("precision_score"),
        )
    )


def sweep_thresholds(
    mentions: DataFrame, saves: DataFrame, codes: CodeLists, step_percent: int = 5
) -> DataFrame:
    """Evaluate the cohort selected at each probability cutoff against patient-level assessments.

    Patients are pre-aggregated by the highest cutoff they meet, so the sweep runs only on counts.
    """
    cutoffs = sequence(lit(0), lit(100), lit(step_percent))
    max_cutoff_met = array_max(
        F.filter(cutoffs, lambda cutoff: col("score") >= cutoff / 100)
    )
    patient_counts = (
        SCORED_FILTER.apply(mentions)
        .filter(isnotnull("patient_id") & (col("prediction") == STATED))
        .groupBy("patient_id")
        .agg(F.max("probability").alias("score"))
        .join(get_latest_assessments(saves, codes), "patient_id", "full")
        .select(
            coalesce(max_cutoff_met, lit(-1)).alias("passes"),
            (col("assessment") == DOCUMENTED).alias("is_documented"),
        )
        .groupBy("passes", "is_documented")
        .count()
    )
    # A zero-count row keeps every cutoff in the result even when there are no patients.
    counts_schema = build_schema(passes=INT, is_documented=FLAG, count=LONG)
    zero_count_row = create_local_dataframe(
        mentions.sparkSession, [(-1, None, 0)], counts_schema
    )

    def count_patients(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_selected = col("passes") >= col("cutoff_percent")
    is_documented = col("is_documented")
    true_positives = count_patients(is_selected & is_documented)
    false_positives = count_patients(is_selected & ~is_documented)
    false_negatives = count_patients(~is_selected & is_documented)
    return (
        patient_counts.union(zero_count_row)
        .withColumn("cutoff_percent", explode(cutoffs))
        .groupBy("cutoff_percent")
        .agg(
            count_patients(is_selected).alias("n_selected"),
            true_positives.alias("n_true"),
            false_positives.alias("n_false"),
            false_negatives.alias("n_missed"),
            safe_divide(true_positives, true_positives + false_positives).alias(
                "precision_score"
            ),
            safe_divide(true_positives, true_positives + false_negatives).alias(
                "recall_score"
            ),
        )
    )


def find_exclusion_candidates(mentions: DataFrame, min_instances: int = 3) -> DataFrame:
    """Find (term, next word) pairs for which most instances are predicted to be irrelevant."""
    irrelevant_instance_id = when(col("prediction") == IRRELEVANT, col("instance_id"))
    return (
        mentions.filter(isnotnull("norm_term"))
        .withColumn("next_word", prevent_inlining(word_after_term("snippet")))
        .filter("next_word != ''")
        .groupBy("norm_term", "next_word")
        .agg(
            count_distinct("instance_id").alias("n_instances"),
            count_distinct(irrelevant_instance_id).alias("n_other"),
            count_distinct("patient_id").alias("n_patients"),
        )
        .withColumn("other_share", col("n_other") / col("n_instances"))
        .filter((col("n_instances") >= min_instances) & (col("other_share") > 0.5))
    )
