"""Training data preparation: labeling, train/validation/test splitting and tokenization."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    size,
    struct,
    when,
)

from chartsift.functions.markers import (
    MAX_TOKENS,
    has_marker_pair,
    tokenize,
    upper_case_markers,
)
from chartsift.functions.text import is_blank
from chartsift.operators.annotations import get_latest_annotations
from chartsift.operators.codes import CodeLists
from chartsift.operators.numbering import number_rows

log = logging.getLogger(__name__)

SPLIT_SEED = "1234"
TRAIN, VALID, TEST = "train", "valid", "test"
DEVELOP, HOLDOUT = "develop", "holdout"
USABLE = "usable"

_SPLIT_SORT_KEY = "lot", "example_id"


@dataclass(frozen=True)
class DatasetSplit:
    """Examples with their ``split_name``, and the size of each split."""

    rows: DataFrame
    sizes: dict[str, int]

    def part(self, name: str) -> DataFrame:
        return self.rows.filter(col("split_name") == name).drop("split_name")


def label_examples(adjudications: DataFrame, codes: CodeLists) -> DataFrame:
    """Add ``label``, ``class_name`` and ``status`` (no_text, unknown_label or usable)."""
    label = codes.class_no("adjudication", "adjudication")
    status = (
        when(is_blank("example_text"), "no_text")
        .when(isnull(label), "unknown_label")
        .otherwise(USABLE)
    )
    return adjudications.withColumns(
        {"label": label, "class_name": codes.class_name(label), "status": status}
    )


def filter_usable_examples(labeled_examples: DataFrame, example_set: str) -> DataFrame:
    """Return ``example_id``, ``example_text`` and ``label`` for the usable examples in a set."""
    condition = (col("example_set") == example_set) & (col("status") == USABLE)
    return labeled_examples.filter(condition).select(
        "example_id", "example_text", "label"
    )


def split_examples(examples: DataFrame, seed: str = SPLIT_SEED) -> DatasetSplit:
    """Split the examples exactly 60/20/20, ordered deterministically by a hash of id and seed.

    Only the ids are sorted, to find the two split boundaries.
    """
    sort_key = struct(
        md5(concat_ws("|", "example_id", lit(seed))).alias("lot"), "example_id"
    )
    ranked_ids, n_examples = number_rows(
        examples.select(inline(array(sort_key))), _SPLIT_SORT_KEY
    )
    n_train = 3 * n_examples // 5
    n_valid = (n_examples - n_train) // 2
    sizes = {TRAIN: n_train, VALID: n_valid, TEST: n_examples - n_train - n_valid}
    log.info("split sizes: %s", sizes)
    split_name = lit(TEST)
    split_by_end_row = {n_train + n_valid: VALID, n_train: TRAIN}
    for boundary in sorted(
        ranked_ids.filter(col("rn").isin(*split_by_end_row)).collect(), reverse=True
    ):
        upper_bound = struct(
            *(lit(boundary[name]).alias(name) for name in _SPLIT_SORT_KEY)
        )
        split_name = when(
            sort_key <= upper_bound, split_by_end_row[boundary.rn]
        ).otherwise(split_name)
    return DatasetSplit(examples.withColumn("split_name", split_name), sizes)


def build_model_inputs(examples: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenize each text, truncate it to ``max_tokens`` and flag if the marked term is retained."""
    return (
        examples.filter(isnotnull("example_text"))
        .withColumn("tokens", tokenize("example_text"))
        .select(
            "example_id",
            size("tokens").alias("n_tokens"),
            array_join(F.slice("tokens", 1, max_tokens), " ").alias("model_text"),
            (size("tokens") > max_tokens).alias("truncated"),
        )
        .withColumn("term_kept", has_marker_pair("model_text"))
    )


def build_examples_from_reviews(
    mentions: DataFrame, saves: DataFrame, codes: CodeLists
) -> DataFrame:
    """Build one example per annotated instance with a snippet, using ``save_id`` as its id."""
    snippets = mentions.groupBy("instance_id").agg(F.min("snippet").alias("snippet"))
    return (
        get_latest_annotations(saves, codes)
        .join(snippets, "instance_id")
        .select(
            col("save_id").alias("example_id"),
            upper_case_markers("snippet").alias("example_text"),
            col("annotated_class").alias("label"),
        )
        .dropna()
    )
