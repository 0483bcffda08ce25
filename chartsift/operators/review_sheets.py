"""Datasets for the review screens: instances, patients, summary counts and supporting snippets."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from chartsift.functions.columns import is_one_of
from chartsift.functions.markers import highlight_as_html
from chartsift.operators.facets import FacetFilter
from chartsift.operators.lookups import salted_join
from chartsift.operators.numbering import number_within_groups

NULL_PLACEHOLDER = "NA"
PAGE_SIZE = 10
EVIDENCE_GROUP_KEY = ("patient_id", "category1", "prediction")
# Layout of the patient summary on the review screen. Placeholders are columns of ``patients``.
PATIENT_CARD_TEMPLATE = """\
Patient ID: {patient_id}
Current Address: {location_city} , {location_state} , {location_country}
Birthplace: {birth_city} , {birth_state}
Patient Name: {patient_name}
Father Name: {father_name}
Mother's Maiden Name: {mother_maiden_name}
Most Recent Facility: {institution_name} : {facility_city} , {facility_state}"""


@dataclass(frozen=True)
class EvidenceSelection:
    """Equality filters for an evidence lookup. Fields left as ``None`` match every row."""

    patient_id: str | None = None
    category1: str | None = None
    prediction: str | None = None
    instance_id: str | None = None
    page_no: int | None = None

    def apply(self, df: DataFrame, *columns: str) -> DataFrame:
        """Filter ``df`` by the selected values of the given columns."""
        for name, value in asdict(self).items():
            if name in columns and value is not None:
                df = df.filter(col(name) == value)
        return df


def count_evidence(mentions: DataFrame) -> DataFrame:
    """Count rows per patient, category and prediction as ``ct``."""
    return mentions.groupBy(*EVIDENCE_GROUP_KEY).agg(count("*").alias("ct"))


def pivot_by_category(mentions: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Count rows per patient and prediction, with one column per category plus ``n_unlisted``."""
    category_counts = (
        count_if(col("category1") == category).alias(f"n_{category.lower()}")
        for category in categories
    )
    unlisted_count = count_if(~is_one_of("category1", categories)).alias("n_unlisted")
    return mentions.groupBy("patient_id", "prediction").agg(
        *category_counts, unlisted_count
    )


def build_instance_sheet(
    mentions: DataFrame, reviewed: DataFrame, filters: FacetFilter
) -> DataFrame:
    """Return the filtered mentions with their review status and the snippet rendered as HTML."""
    joined = salted_join(
        filters.apply(mentions), _with_reviewed_flag(reviewed), "instance_id", "left"
    )
    display_columns = {
        "snippet_html": highlight_as_html("snippet"),
        "status": _review_status_label(),
    }
    return joined.withColumns(display_columns).drop("snippet", "is_reviewed")


def build_patient_cards(patients: DataFrame) -> DataFrame:
    """Build each patient's distinct summary cards, rendering nulls as ``NA``."""
    parts = []
    for text, column, _, _ in Formatter().parse(PATIENT_CARD_TEMPLATE):
        parts += [lit(text), coalesce(column, lit(NULL_PLACEHOLDER))]
    return patients.select(
        "patient_id", concat(*parts).alias("summary_card")
    ).distinct()


def build_patient_sheet(
    patients: DataFrame, mentions: DataFrame, origins: DataFrame, reviewed: DataFrame
) -> DataFrame:
    """Return summary cards, evidence counts, form counts and review status per known patient."""
    all_cards = array_join(sort_array(collect_list("summary_card")), "\n\n")
    cards = (
        build_patient_cards(patients)
        .groupBy("patient_id")
        .agg(all_cards.alias("summary_card"))
    )
    entries = sort_array(collect_list(struct("prediction", "category1", "ct")))
    evidence = (
        count_evidence(mentions).groupBy("patient_id").agg(entries.alias("evidence"))
    )
    return (
        cards.join(evidence, "patient_id", "left")
        .join(origins, "patient_id", "left")
        .join(_with_reviewed_flag(reviewed), "patient_id", "left")
        .withColumns(
            {
                "evidence": coalesce("evidence", array()),
                "status": _review_status_label(),
            }
        )
        .drop("is_reviewed")
    )


def paginate_snippets(mentions: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each evidence group's snippets in instance order, separated by ``<hr>``."""
    snippets = (
        mentions.select(*EVIDENCE_GROUP_KEY, "instance_id", "snippet")
        .dropna(subset=EVIDENCE_GROUP_KEY)
        .fillna({"snippet": NULL_PLACEHOLDER})
    )
    sorted_snippets = sort_array(collect_list(struct("rn", "snippet")))["snippet"]
    paginated = (
        part.groupBy(
            *EVIDENCE_GROUP_KEY, ceil(col("rn") / page_size).alias("page_no")
        ).agg(
            ceil(F.max("group_size") / page_size).alias("total_pages"),
            F.max("group_size").alias("total_snippets"),
            array_join(sorted_snippets, "<hr>").alias("page_text"),
        )
        for part in number_within_groups(
            snippets, EVIDENCE_GROUP_KEY, ["instance_id", "snippet"]
        )
    )
    return reduce(DataFrame.union, paginated)


def drill_down(
    mentions: DataFrame,
    filters: FacetFilter,
    selection: EvidenceSelection = EvidenceSelection(),
) -> DataFrame:
    """Return all evidence for patients matching the filters, numbered and paginated per group.

    ``in_filter`` flags the rows that match the filters themselves. ``selection`` narrows the result
    without changing any values. Its patient, category and prediction predicates are pushed down
    to the scan, so a lookup only paginates the requested groups.
    """
    mentions = selection.apply(mentions, "patient_id")
    patients = filters.apply(mentions).select("patient_id").distinct()
    evidence = selection.apply(mentions, *EVIDENCE_GROUP_KEY).dropna(
        subset=EVIDENCE_GROUP_KEY
    )
    snippet = coalesce("snippet", lit(NULL_PLACEHOLDER))
    is_filtered_out = ~filters.passes().eqNullSafe(True)
    evidence = salted_join(evidence, patients, "patient_id", "left_semi").select(
        *EVIDENCE_GROUP_KEY,
        "instance_id",
        snippet.alias("snippet"),
        is_filtered_out.alias("is_left_out"),
    )
    parts = number_within_groups(
        evidence, EVIDENCE_GROUP_KEY, ["instance_id", "snippet", "is_left_out"]
    )
    paginated = reduce(DataFrame.union, parts).select(
        *EVIDENCE_GROUP_KEY,
        col("rn").alias("snippet_no"),
        ceil(col("rn") / PAGE_SIZE).alias("page_no"),
        ceil(col("group_size") / PAGE_SIZE).alias("total_pages"),
        "instance_id",
        "snippet",
        (~col("is_left_out")).alias("in_filter"),
    )
    return selection.apply(paginated, "instance_id", "page_no")


def get_review_status(
    mentions: DataFrame, instance_reviews: DataFrame, patient_reviews: DataFrame
) -> DataFrame:
    """Return the review status of every instance and patient in ``mentions``."""

    def get_level_status(level: str, reviews: DataFrame) -> DataFrame:
        subject_id = col(f"{level}_id").alias("subject_id")
        return (
            mentions.select(subject_id)
            .dropna()
            .distinct()
            .join(
                _with_reviewed_flag(reviews.select(subject_id).distinct()),
                "subject_id",
                "left",
            )
            .select(
                lit(level).alias("review_level"),
                "subject_id",
                _review_status_label().alias("status"),
            )
        )

    instance_status = get_level_status("instance", instance_reviews)
    return instance_status.union(get_level_status("patient", patient_reviews))


def _with_reviewed_flag(reviewed: DataFrame) -> DataFrame:
    return reviewed.withColumn("is_reviewed", lit(True))


def _review_status_label() -> Column:
    return when(col("is_reviewed"), "Reviewed").otherwise("Unreviewed")
