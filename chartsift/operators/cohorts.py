"""Cohort membership derived from notes and registration forms.

Evidence is aggregated to one or a few rows per patient before any join, so that patients with
many rows do not skew the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from chartsift.functions.columns import is_one_of
from chartsift.functions.measures import count_product, cohens_kappa, nan_to_null
from chartsift.functions.text import normalize_term, normalize_whitespace
from chartsift.operators.annotations import (
    get_latest_annotations,
    get_latest_assessments,
)
from chartsift.operators.categories import TermMap
from chartsift.operators.codes import BORN, NEGATED, STATED, STATED_CLASS, CodeLists
from chartsift.operators.lookups import salted_join


@dataclass(frozen=True)
class CohortDefinition:
    """The ``categories`` of the term map that make up a cohort, and how the forms record origin.

    ``form_columns`` maps categories to their form count column, if any. ``other_answers`` maps
    answers to count columns, in priority order, for patients whom no form places in the cohort.
    """

    categories: Sequence[str]
    form_columns: Mapping[str, str]
    other_answers: Mapping[str, str]

    def is_on_form(self) -> Column:
        count_cols = (
            self.form_columns[name]
            for name in self.categories
            if name in self.form_columns
        )
        return array_max(array(lit(0), *count_cols)) > 0


def compute_form_agreement(
    mentions: DataFrame, origins: DataFrame, cohort: CohortDefinition
) -> DataFrame:
    """Compute text/form agreement counts and Cohen's kappa per category for patients with forms."""
    stated_categories = (
        _filter_origin_mentions(mentions, cohort.form_columns)
        .groupBy("patient_id")
        .agg(collect_set("category1").alias("stated"))
    )

    def count_patients(category: str) -> Column:
        in_text = array_contains("stated", category)
        on_form = col(cohort.form_columns[category]) > 0
        return struct(
            lit(category).alias("category1"),
            count_if(in_text).alias("n_text"),
            count_if(on_form).alias("n_form"),
            count_if(in_text & on_form).alias("n_both"),
        )

    n_patients, n_text, n_form, n_both = map(
        col, ("n_patients", "n_text", "n_form", "n_both")
    )
    n_neither = n_patients - n_text - n_form + n_both
    chance_agreement = count_product(n_text, n_form) + count_product(
        n_patients - n_text, n_patients - n_form
    )
    category_counts = array(*map(count_patients, cohort.form_columns))
    return (
        origins.join(stated_categories, "patient_id", "left")
        .agg(count("*").alias("n_patients"), category_counts.alias("tallies"))
        .select("n_patients", inline("tallies"))
        .select(
            "category1",
            "n_both",
            (n_text - n_both).alias("n_text_only"),
            (n_form - n_both).alias("n_form_only"),
            n_neither.alias("n_neither"),
            cohens_kappa(n_patients, n_both + n_neither, chance_agreement).alias(
                "kappa"
            ),
        )
    )


def build_reviewed_cohort(
    mentions: DataFrame,
    new_instances: DataFrame,
    instance_saves: DataFrame,
    patient_saves: DataFrame,
    origins: DataFrame,
    codes: CodeLists,
    cohort: CohortDefinition,
) -> DataFrame:
    """Return the cohort patients identified from notes, with annotations overriding predictions.

    Each row includes the supporting instance counts, whether a form agrees, and the latest
    patient-level assessment.
    """
    is_predicted = codes.class_no("class", "prediction") == STATED_CLASS
    candidates = (
        mentions.filter(
            isnotnull("patient_id") & is_one_of("category1", cohort.categories)
        )
        .groupBy("patient_id", "instance_id")
        .agg(bool_or(is_predicted).alias("is_predicted"))
    )
    new_flags = new_instances.select(
        "instance_id", lit(True).alias("is_new")
    ).distinct()
    instance_status = get_latest_annotations(instance_saves, codes).join(
        new_flags, "instance_id", "full"
    )
    is_stated = when(isnotnull("save_id"), col("annotated_class") == STATED_CLASS)
    evidence = (
        salted_join(
            candidates, instance_status, "instance_id", "left", keys_from=mentions
        )
        .filter(is_stated.otherwise(col("is_predicted")))
        .groupBy("patient_id")
        .agg(
            count("*").alias("n_instances"),
            count("is_new").alias("n_new"),
            count("save_id").alias("n_reviewed"),
        )
    )
    return (
        evidence.join(origins, "patient_id", "left")
        .join(get_latest_assessments(patient_saves, codes), "patient_id", "left")
        .select(*evidence.columns, cohort.is_on_form().alias("on_form"), "assessment")
    )


def find_newly_identified_patients(
    mentions: DataFrame, origins: DataFrame, cohort: CohortDefinition
) -> DataFrame:
    """Return the cohort patients identified from notes but not from any form."""
    stated_categories = (
        when(bool_or(col("category1") == category), category)
        for category in sorted(cohort.categories)
    )
    evidence = (
        _filter_origin_mentions(mentions, cohort.categories)
        .groupBy("patient_id")
        .agg(
            count_distinct("instance_id").alias("n_instances"),
            concat_ws(",", *stated_categories).alias("categories"),
            F.max(nan_to_null("probability")).alias("best_probability"),
        )
    )
    answers = (
        when(col(count_col) > 0, answer)
        for answer, count_col in cohort.other_answers.items()
    )
    form_state = coalesce(when(isnull("has_form"), "no_record"), *answers, lit("blank"))
    return (
        evidence.join(origins.withColumn("has_form", lit(True)), "patient_id", "left")
        .filter(~cohort.is_on_form())
        .select(*evidence.columns, form_state.alias("form_state"))
    )


def find_conflicting_evidence(
    mentions: DataFrame, saves: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return origins both stated and negated in a patient's notes, with the latest assessment."""
    relevant_mentions = mentions.filter(is_one_of("prediction", (STATED, NEGATED)))
    assessments = get_latest_assessments(saves, codes)
    return (
        _count_instances_by_prediction(
            relevant_mentions, n_stated=STATED, n_negated=NEGATED
        )
        .filter("n_stated > 0 AND n_negated > 0")
        .join(
            assessments.withColumnRenamed("assessment", "latest_assessment"),
            "patient_id",
            "left",
        )
        .drop("n_instances")
    )


def summarize_birthplace_evidence(
    patients: DataFrame, term_map: TermMap, mentions: DataFrame
) -> DataFrame:
    """Map each patient's birthplace to categories and add the instance counts from their notes."""
    birthplaces = patients.select(
        "patient_id",
        normalize_term(normalize_whitespace("birth_state")).alias("norm_term"),
    )
    birth_categories = (
        term_map.per_category(birthplaces).select("patient_id", "category1").distinct()
    )
    counts = _count_instances_by_prediction(mentions, n_born=BORN, n_stated=STATED)
    return (
        birth_categories.join(counts, ["patient_id", "category1"], "left")
        .fillna(0)
        .withColumn("birthplace_only", col("n_born") + col("n_stated") == 0)
    )


def build_facility_rollup(
    patients: DataFrame,
    mentions: DataFrame,
    origins: DataFrame,
    cohort: CohortDefinition,
) -> DataFrame:
    """Count cohort patients identified by text, form or either, by facility, state and overall.

    A patient may be listed at several facilities, so each level counts its own distinct patients.
    """
    text_patients = (
        _filter_origin_mentions(mentions, cohort.categories)
        .select("patient_id")
        .distinct()
    )
    form_patients = origins.filter(cohort.is_on_form()).select("patient_id")
    levels_expr = """stack(3,
        'facility', facility_state, institution_name,
        'state', facility_state, NULL,
        'all', NULL, NULL) AS (geo_level, facility_state, institution_name)"""
    return (
        patients.selectExpr("patient_id", levels_expr)
        .distinct()
        .join(text_patients.withColumn("by_text", lit(True)), "patient_id", "left")
        .join(form_patients.withColumn("by_form", lit(True)), "patient_id", "left")
        .groupBy("geo_level", "facility_state", "institution_name")
        .agg(
            count("*").alias("n_patients"),
            count("by_text").alias("n_text"),
            count("by_form").alias("n_form"),
            count(coalesce("by_text", "by_form")).alias("n_either"),
        )
        .withColumn("prevalence", col("n_either") / col("n_patients"))
    )


def _filter_origin_mentions(
    mentions: DataFrame, categories: Iterable[str]
) -> DataFrame:
    """Return the mentions predicted to state one of the categories as a patient's origin."""
    is_stated = isnotnull("patient_id") & (col("prediction") == STATED)
    return mentions.filter(is_stated & is_one_of("category1", categories))


def _count_instances_by_prediction(
    mentions: DataFrame, **predictions: str
) -> DataFrame:
    """Count instances per patient and category, in total and for each named prediction."""
    flags = (
        bool_or(col("prediction") == predictions[name]).alias(name)
        for name in predictions
    )
    counts = (count_if(name).alias(name) for name in predictions)
    return (
        mentions.filter("patient_id IS NOT NULL AND category1 IS NOT NULL")
        .groupBy("patient_id", "category1", "instance_id")
        .agg(*flags)
        .groupBy("patient_id", "category1")
        .agg(count("*").alias("n_instances"), *counts)
    )
