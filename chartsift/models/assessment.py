"""Predict patient-level assessments from evidence counts in notes and forms."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    md5,
    signum,
    transform,
    when,
)

from chartsift.functions.columns import complex_literal, is_one_of
from chartsift.operators.annotations import get_latest_assessments
from chartsift.operators.codes import CodeLists
from chartsift.operators.cohorts import CohortDefinition
from chartsift.operators.examples import TEST, TRAIN

UNLABELLED = "unlabelled"

_PATIENT_COLUMNS = "patient_id", "assessment", "split_name"


def build_patient_features(
    mentions: DataFrame,
    origins: DataFrame,
    saves: DataFrame,
    codes: CodeLists,
    cohort: CohortDefinition,
) -> DataFrame:
    """Return the latest ``assessment``, ``split_name`` and ``features`` per patient with mentions.

    Features encode the presence and count of each predicted class, separately for cohort and
    non-cohort categories, plus the form counts. A quarter of the assessed patients are held out
    for testing, based on a hash of the patient ID.
    """
    in_cohort = is_one_of("category1", cohort.categories)
    class_filters = [col("prediction") == name for name in codes.model_class_names()]
    mention_counts = (
        count_if(is_class & in_group)
        for is_class in class_filters
        for in_group in (in_cohort, ~in_cohort)
    )
    form_counts = array([name for name in origins.columns if name != "patient_id"])
    counts = transform(concat("in_notes", form_counts), lambda n: greatest(n, lit(0)))
    features = concat(transform(counts, signum), transform(counts, log1p))
    split_name = (
        when(isnull("assessment"), UNLABELLED)
        .when(md5("patient_id") < "4", TEST)
        .otherwise(TRAIN)
    )
    return (
        mentions.filter(isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(array(*mention_counts).alias("in_notes"))
        .join(origins, "patient_id", "left")
        .join(get_latest_assessments(saves, codes), "patient_id", "left")
        .withColumn("split_name", split_name)
        .select(*_PATIENT_COLUMNS, array_to_vector(features).alias("features"))
    )


def fit_assessment_model(patients: DataFrame) -> PipelineModel | None:
    """Fit multinomial logistic regression on the train split, or return ``None`` if it is empty."""
    train_df = patients.filter(col("split_name") == TRAIN)
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="assessment", outputCol="label", stringOrderType="alphabetAsc"
        ),
        LogisticRegression(family="multinomial", regParam=0.02, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df)


def propose_assessments(patients: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each patient's predicted assessment and probability; both are null without a model."""
    if model is None:
        predicted = lit(None).cast("string")
        probability = lit(None).cast("double")
    else:
        indexer, lr_model = model.stages
        patients = lr_model.transform(patients)
        labels = complex_literal(indexer.labels, "array<string>")
        predicted = get(labels, col("prediction").cast("int"))
        probability = array_max(vector_to_array("probability"))
    return patients.select(
        *_PATIENT_COLUMNS,
        predicted.alias("predicted"),
        probability.alias("probability")
    )
