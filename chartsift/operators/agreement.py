"""Inter-annotator agreement and consensus labels."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    negative,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from chartsift.functions.measures import count_product, cohens_kappa
from chartsift.operators.annotations import SAVE_ORDER, filter_valid_instance_saves
from chartsift.operators.codes import CodeLists
from chartsift.operators.lookups import LookupTable, SaltedJoiner, salted_join
from chartsift.sources.workspace import checkpoint_dataframe

CONSENSUS_ITERATIONS = 10
VOTES_PER_SALT = 64


def votes(saves: DataFrame, codes: CodeLists) -> DataFrame:
    """Return each non-null annotator's latest class per instance as ``vote``."""
    annotated_class = codes.class_no("annotation", "annotated_prediction")
    return (
        filter_valid_instance_saves(saves, codes)
        .groupBy("instance_id", "annotator")
        .agg(max_by(annotated_class, struct(*SAVE_ORDER)).alias("vote"))
        .filter("annotator IS NOT NULL AND vote IS NOT NULL")
    )


def compute_pairwise_agreement(annotator_votes: DataFrame) -> DataFrame:
    """Compute overlap, agreement counts and Cohen's kappa for annotator pairs sharing an instance.

    Votes are self-joined on the instance. Instances with many votes are salted to avoid skew: one
    side is split across the salts and the other is replicated to each of them.
    """
    annotator_votes = checkpoint_dataframe(annotator_votes)
    n_salts = ceil(col("count") / VOTES_PER_SALT)
    shared_instances = (
        annotator_votes.groupBy("instance_id").count().filter("count > 1")
    )
    shared_votes = salted_join(
        annotator_votes, shared_instances, "instance_id", "inner"
    )
    # Spark would size partitions by input size, which is a poor estimate of the self-join's output.
    n_partitions = int(
        annotator_votes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["instance_id", "salt"]

    def build_join_side(suffix: str, salt: Column) -> DataFrame:
        salted = shared_votes.select("instance_id", salt, "annotator", "vote")
        return salted.toDF(
            *join_keys, f"annotator_{suffix}", f"vote_{suffix}"
        ).repartition(n_partitions, *join_keys)

    class_counts = (
        build_join_side("a", pmod(xxhash64("annotator"), n_salts))
        .join(build_join_side("b", explode(sequence(lit(0), n_salts - 1))), join_keys)
        .filter("annotator_a < annotator_b")
        .selectExpr("*", "stack(2, vote_a, true, vote_b, false) AS (vote, is_by_a)")
        .groupBy("annotator_a", "annotator_b", "vote")
        .agg(
            count_if("is_by_a").alias("shared"),
            count_if(expr("is_by_a AND vote_a = vote_b")).alias("agreed"),
            count_product(count_if("is_by_a"), count_if(~col("is_by_a"))).alias(
                "chance"
            ),
        )
    )
    return class_counts.groupBy("annotator_a", "annotator_b").agg(
        F.sum("shared").alias("n_shared"),
        F.sum("agreed").alias("n_agreed"),
        cohens_kappa(F.sum("shared"), F.sum("agreed"), F.sum("chance")).alias("kappa"),
    )


def compute_consensus(
    annotator_votes: DataFrame, max_iterations: int = CONSENSUS_ITERATIONS
) -> DataFrame:
    """Compute each instance's class by vote, weighting annotators by agreement with the consensus.

    All weights start at 1; the consensus and the weights are then updated alternately.
    Weights are learned from instances with at least two votes. Iteration stops early once they
    converge, since further iterations would give the same result.
    """
    all_votes = checkpoint_dataframe(annotator_votes)
    instance_joiner = SaltedJoiner(all_votes, "instance_id")
    shared_instances = all_votes.groupBy("instance_id").count().filter("count > 1")
    shared_votes = checkpoint_dataframe(
        instance_joiner.join(all_votes, shared_instances, "left_semi")
    )
    weights = checkpoint_dataframe(
        shared_votes.select("annotator", lit(1).alias("weight")).distinct()
    )
    weight_lookup = LookupTable(weights, "annotator")
    for _ in range(max_iterations - 1):
        weighted_votes = weight_lookup.join(shared_votes, "inner", weights)
        weights, n_changed = _update_annotator_weights(
            instance_joiner.join(
                weighted_votes, _select_consensus_class(weighted_votes), "inner"
            )
        )
        if not n_changed:
            break
    # Annotators with no shared instances have no learned weight, but their votes win uncontested.
    return _select_consensus_class(weight_lookup.join(all_votes, "left", weights))


def _select_consensus_class(weighted_votes: DataFrame) -> DataFrame:
    """Select the class with the highest total weight per instance; ties go to the lowest class."""
    sort_key = struct(negative("backing"), "vote")
    return (
        weighted_votes.groupBy("instance_id", "vote")
        .agg(F.sum("weight").alias("backing"), count("*").alias("n"))
        .groupBy("instance_id")
        .agg(
            min_by("vote", sort_key).alias("consensus_class"),
            F.sum("n").alias("n_votes"),
            min_by("n", sort_key).alias("n_agreeing"),
        )
    )


def _update_annotator_weights(votes_with_consensus: DataFrame) -> tuple[DataFrame, int]:
    """Return annotator weights (smoothed agreement rates in thousandths) and how many changed."""
    weight = expr("1000 * (count_if(vote = consensus_class) + 1) DIV (count(*) + 2)")
    observation = Observation()
    weights = (
        votes_with_consensus.groupBy("annotator")
        .agg(F.max("weight").alias("before"), weight.alias("weight"))
        .observe(observation, count_if(col("weight") != col("before")).alias("n"))
        .drop("before")
    )
    return checkpoint_dataframe(weights), observation.get["n"]
