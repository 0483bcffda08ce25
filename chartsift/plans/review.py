"""Queries for the review UI and maintenance of the review table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartsift.jobs.review_store import AnnotationTables, ReviewTables
from chartsift.operators import facets, review_order, review_sheets, scores
from chartsift.operators.annotations import (
    get_reviewed_instances,
    get_reviewed_patients,
)
from chartsift.operators.codes import BORN, STATED
from chartsift.operators.facets import SCORED_FILTER, FacetFilter
from chartsift.operators.review_sheets import EvidenceSelection
from chartsift.plans.origins import CATEGORIES
from chartsift.sources.stores import Source
from chartsift.sources.workspace import new_work_folder
from chartsift.warehouse import Warehouse

# Default review campaign: likely but not certain statements of the most common origins.
CAMPAIGN_FILTER = FacetFilter(
    norm_term=("velmoran", "velmora", "tessuvan", "druvamese", "outer islander"),
    category1=("Eastreach", "Northreach"),
    prediction=(STATED, BORN),
    probability=(0.5, 0.99),
)


def patient_evidence_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count scored instances per patient, category and prediction for drill-down."""
    return review_sheets.count_evidence(Warehouse(spark, source)["mentions"])


def patient_category_pivot(
    spark: SparkSession, source: Source, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Initialize review: create missing annotation tables and pivot evidence counts by category."""
    AnnotationTables(new_work_folder(spark, "annotations")).create_if_absent()
    return review_sheets.pivot_by_category(
        Warehouse(spark, source)["mentions"], categories
    )


def instance_review_sheet(
    spark: SparkSession, source: Source, filters: FacetFilter = CAMPAIGN_FILTER
) -> DataFrame:
    """Return the filtered instances with their details, highlighted snippet and review status."""
    warehouse = Warehouse(spark, source)
    reviewed_instances = get_reviewed_instances(
        warehouse["instance_saves"], warehouse.codes()
    )
    return review_sheets.build_instance_sheet(
        warehouse["mentions"], reviewed_instances, filters
    )


def patient_review_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's details, text evidence, form counts and review status."""
    warehouse = Warehouse(spark, source)
    reviewed_patients = get_reviewed_patients(
        warehouse["patient_saves"], warehouse.codes()
    )
    return review_sheets.build_patient_sheet(
        warehouse["patients"],
        warehouse["mentions"],
        warehouse["structured_origins"],
        reviewed_patients,
    )


def patient_summary_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Format each patient's address, birthplace, family names and latest facility as text."""
    return review_sheets.build_patient_cards(Warehouse(spark, source)["patients"])


def snippet_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Paginate snippets by patient, category and prediction, ten per page."""
    return review_sheets.paginate_snippets(Warehouse(spark, source)["mentions"])


def drill_down(
    spark: SparkSession,
    source: Source,
    filters: FacetFilter = CAMPAIGN_FILTER,
    selection: EvidenceSelection = EvidenceSelection(),
) -> DataFrame:
    """Paginate all evidence, or a selected subset, for patients matching the filters."""
    return review_sheets.drill_down(
        Warehouse(spark, source)["mentions"], filters, selection
    )


def facet_choices(
    spark: SparkSession, source: Source, filters: FacetFilter = CAMPAIGN_FILTER
) -> DataFrame:
    """Return each facet's available values and counts with the other filters applied."""
    return facets.facet_choices(Warehouse(spark, source)["mentions"], filters)


def facet_probability_bounds(
    spark: SparkSession, source: Source, filters: FacetFilter = CAMPAIGN_FILTER
) -> DataFrame:
    """Compute the probability slider bounds for multi-select facet filters."""
    return facets.compute_probability_bounds(
        Warehouse(spark, source)["mentions"], filters
    )


def facet_probability_range(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the probability slider bounds per combination of term, category and prediction."""
    return facets.compute_probability_ranges(Warehouse(spark, source)["mentions"])


def filtered_patients(
    spark: SparkSession, source: Source, filters: FacetFilter = CAMPAIGN_FILTER
) -> DataFrame:
    """Return patients matching the filters, each with the top-scoring match to review first."""
    return facets.get_filtered_patients(Warehouse(spark, source)["mentions"], filters)


def review_queue(
    spark: SparkSession, source: Source, filters: FacetFilter = SCORED_FILTER
) -> DataFrame:
    """Build a single review queue ordered by patient, with previous and next instance IDs."""
    return review_order.build_review_queue(
        Warehouse(spark, source)["mentions"], filters
    )


def review_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Sample up to 20 unreviewed instances per category and prediction to cover rare strata."""
    warehouse = Warehouse(spark, source)
    reviewed_instances = get_reviewed_instances(
        warehouse["instance_saves"], warehouse.codes()
    )
    return review_order.draw_stratified_sample(
        warehouse["mentions"], reviewed_instances
    )


def least_sure_instances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 50 lowest-confidence unreviewed instances per predicted class."""
    warehouse = Warehouse(spark, source)
    reviewed_instances = get_reviewed_instances(
        warehouse["instance_saves"], warehouse.codes()
    )
    return review_order.select_least_confident(
        warehouse["mentions"], reviewed_instances
    )


def probability_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram of model confidence scores with 30 equal-width bins."""
    return scores.compute_histogram(Warehouse(spark, source)["mentions"], "probability")


def approx_probability_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate score quantiles per category and prediction to guide the probability filter."""
    return scores.estimate_probability_quantiles(Warehouse(spark, source)["mentions"])


def repair_review_table(spark: SparkSession, source: Source) -> DataFrame:
    """Store valid and invalid review rows separately and return each distinct row's status."""
    warehouse = Warehouse(spark, source)
    review_tables = ReviewTables(new_work_folder(spark, "review"))
    return review_tables.repair(
        warehouse["mentions"], warehouse["patients"], warehouse.codes()
    )


def recategorize_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Recategorize the review table using the current term map, without rescoring."""
    warehouse = Warehouse(spark, source)
    review_tables = ReviewTables(new_work_folder(spark, "review"))
    review_tables.mentions.create_if_absent(warehouse["mentions"])
    return review_tables.recategorize(warehouse.term_map())
