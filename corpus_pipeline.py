"""Pipeline that turns raw documents into packed training sequences, materializing each stage.

Each stage takes the Spark session, the previous stage's output and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from chartsift.llm.queries import (
    SIMHASH_PARAMS,
    pack_with_checksums,
    read_table,
    train_toxicity_model,
)
from chartsift.llm.secret_scan import train_scanner, build_weakly_labelled_examples
from chartsift.llm.simhash import drop_near_duplicates
from chartsift.sources.workspace import new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Null texts and texts with no words form one group."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, keeping all rows and recomputing ``n_chars`` where the text changed."""
    with_original_df = docs.select("text", struct("*").alias("before"))
    redacted_df = train_scanner(build_weakly_labelled_examples(docs)).redact(
        with_original_df
    )
    updated_struct = col("before").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("text") != col("before.text"), length("text"))
        updated_struct = updated_struct.withField(
            "n_chars", n_chars.otherwise(col("before.n_chars"))
        )
    return redacted_df.select(updated_struct.alias("after")).select("after.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token IDs and position. Treat null text as empty."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to shared storage and reading it back."""
    work_folder = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet((work_folder / stage_name).path)
        docs = spark.read.parquet((work_folder / stage_name).path)
    return docs
