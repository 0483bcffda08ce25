"""Review queue ordering and sampling of instances for review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    md5,
    sequence,
    struct,
    when,
)

from chartsift.operators.facets import SCORED_FILTER, FacetFilter
from chartsift.operators.numbering import number_rows
from chartsift.operators.picking import top_n_per_group

SAMPLE_SEED = "1234"
QUEUE_BLOCK = 4096


def build_review_queue(
    mentions: DataFrame, filters: FacetFilter = SCORED_FILTER
) -> DataFrame:
    """Order the filtered instances by patient and add the previous and next instance IDs.

    Windows are partitioned by fixed-size blocks of the numbered queue, so one patient's run of
    consecutive rows can span any number of tasks.
    """
    # Null-safe key: a null patient ID sorts last and compares like any other value.
    patient_key = coalesce(concat(lit("0"), "patient_id"), lit("1")).alias("patient")
    pairs = (
        filters.apply(mentions)
        .select(patient_key, "patient_id", "instance_id")
        .distinct()
    )
    queue, _ = number_rows(pairs, ["patient", "instance_id"])

    rn = col("rn")
    block_window = Window.partitionBy("block").orderBy("rn")
    # Replicate boundary rows into the adjacent block so lag and lead work across blocks.
    target_blocks = array_distinct(array(_block_index(rn - 1), _block_index(rn + 1)))
    window_columns = {
        "previous_instance_id": lag("instance_id").over(block_window),
        "next_instance_id": lead("instance_id").over(block_window),
        "run_start": when(
            col("patient") != lag("patient", default="").over(block_window), rn
        ),
    }
    run_start = coalesce(F.max("run_start").over(block_window), "earlier_start")
    return (
        queue.withColumn("block", explode(target_blocks))
        .withColumns(window_columns)
        .filter(col("block") == _block_index(rn))
        .join(_find_cross_block_run_starts(queue), "block", "left")
        .select(
            "patient_id",
            "instance_id",
            rn.alias("queue_position"),
            (rn - run_start + 1).alias("patient_position"),
            "previous_instance_id",
            "next_instance_id",
        )
    )


def draw_stratified_sample(
    mentions: DataFrame,
    reviewed: DataFrame,
    per_stratum: int = 20,
    seed: str = SAMPLE_SEED,
) -> DataFrame:
    """Deterministically sample unreviewed instances, stratified by category and prediction."""
    candidates = (
        mentions.select("category1", "prediction", "instance_id")
        .distinct()
        .join(reviewed, "instance_id", "left_anti")
        .select(struct("category1", "prediction").alias("stratum"), "instance_id")
    )
    sample_hash = md5(concat_ws("|", "instance_id", lit(seed)))
    sampled = top_n_per_group(
        candidates, "stratum", [sample_hash, "instance_id"], per_stratum, "draw_no"
    )
    stratum_sizes = candidates.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.*", "instance_id", "draw_no", "stratum_size"
    )


def select_least_confident(
    mentions: DataFrame, reviewed: DataFrame, per_class: int = 50
) -> DataFrame:
    """Return the unreviewed instances with the lowest probability in each predicted class."""
    candidates = (
        SCORED_FILTER.apply(mentions)
        .filter(isnotnull("prediction"))
        .groupBy("prediction", "instance_id")
        .agg(F.min("probability").alias("probability"))
        .join(reviewed, "instance_id", "left_anti")
        .select("prediction", "instance_id", "probability")
    )
    order_by = "probability", "instance_id"
    return top_n_per_group(candidates, "prediction", order_by, per_class, "rank_no")


def _block_index(position: Column) -> Column:
    return floor(position / QUEUE_BLOCK)


def _find_cross_block_run_starts(queue: DataFrame) -> DataFrame:
    """For each block that starts partway through a patient's rows, return their first position."""
    first_block = _block_index(col("earlier_start"))
    last_block = _block_index(col("end"))
    return (
        queue.groupBy("patient")
        .agg(F.min("rn").alias("earlier_start"), F.max("rn").alias("end"))
        .filter(first_block < last_block)
        .select(
            "earlier_start",
            explode(sequence(first_block + 1, last_block)).alias("block"),
        )
    )
