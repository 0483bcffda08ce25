"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The queries return digests instead of texts and token ids, so that runs are cheap to compare.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from chartsift.llm.batches import TOKEN_ID, slice_batches
from chartsift.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
    decode_turns,
)
from chartsift.llm.embedding_dedup import LshSearchConfig, find_near_duplicate_vectors
from chartsift.llm.neighbours import ForestIndex
from chartsift.llm.packing import pack_documents
from chartsift.llm.piece_encoding import encode_pieces
from chartsift.llm.records import read_records, write_records
from chartsift.llm.secret_scan import (
    PATTERNS,
    TAGGED,
    train_scanner,
    build_weakly_labelled_examples,
)
from chartsift.llm.sharding import shard_documents
from chartsift.llm.simhash import find_near_duplicate_groups
from chartsift.llm.tokenizing import TextEncoder, get_tokenizer_path
from chartsift.llm.toxicity import ToxicityModel, train_on_documents
from chartsift.operators.lookups import LookupTable
from chartsift.sources.schemas import LONG, TEXT, build_schema
from chartsift.sources.workspace import new_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
# Maximum numbers of clean and toxic documents used to train the toxicity model.
MAX_LABELLED = 12_000, 3_000

_DIGESTS = build_schema(
    conv_id=LONG,
    n_turns=LONG,
    turns_sha256=TEXT,
    loss_chars=LONG,
    loss_sha256=TEXT,
    formatted_chars=LONG,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labels that are not held out. Conflicting labels resolve to toxic.

    Document ids are sampled before the join to the texts, to avoid shuffling the corpus.
    """
    train_labels = labels.where(~_is_held_out() & col("toxic").isin(0, 1))
    resolved_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean_df, toxic_df = (
        resolved_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
        for label, max_rows in enumerate(MAX_LABELLED)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    return train_on_documents(examples, max_examples=sum(MAX_LABELLED))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards of equal row counts, co-locating identical texts."""
    manifest = shard_documents(read_table(spark, data_dir, "documents"), n_shards=40)
    balance_mode = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_mode, "shard", "slot", grown_shard
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of up to 4,096 tokens."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents and add a checksum for each piece, moving ``ids`` to the last column."""
    pieces = pack_documents(
        docs, TextEncoder(get_tokenizer_path(WORD_TOKENIZER), end_id=2)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *(checksum if name == "ids" else name for name in pieces.columns), "ids"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ForestIndex(vectors).nearest(vectors.where("vec_id % 100 = 0"), k=10)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as record files in the shared folder, then read and summarise them."""
    folder = new_work_folder(spark, "records")
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER), end_id=0)
    write_records(read_table(spark, data_dir, "documents"), encoder, folder)
    checksum = crc32("ids").alias("ids_crc32")
    return read_records(folder).select("doc_id", "start", _count_tokens(), checksum)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a digest of the full matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    digest = sha2(
        format_spans(F.filter("spans", lambda span: span.kind != TAGGED)), 256
    )
    summary_cols = (
        *map(count_spans, PATTERNS),
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
    scanned_df = train_scanner(build_weakly_labelled_examples(docs)).scan(
        docs, with_lead=True
    )
    return scanned_df.select("doc_id", *summary_cols)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group, matching within a label at cosine similarity >= 0.93."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, LshSearchConfig(threshold=0.93))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL), with_decoded=True
    ).select(
        "doc_id",
        _count_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format and decode conversations, then hash each conversation's turns and loss text.

    A conversation is hashed in the partition that formatted it. Partial SHA-256 digests cannot be
    combined, so a multipart conversation is shuffled to one task, which streams it in slices.
    """
    template = ChatTemplate(get_tokenizer_path(BYTE_TOKENIZER))
    keyed_df = turns.withColumn("key", xxhash64("conv_id"))
    multipart_keys = LookupTable(
        keyed_df.where(col("turn") >= TURNS_PER_PART).select("key").distinct(), "key"
    )
    single_part_df, multipart_df = (
        decode_turns(
            format_conversations(multipart_keys.join(keyed_df, how), template), template
        )
        for how in ("left_anti", "left_semi")
    )
    repartitioned_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "turn_no"
    )
    digests = (
        df.mapInArrow(_digest_conversations, _DIGESTS)
        for df in (single_part_df, repartitioned_df)
    )
    return reduce(DataFrame.union, digests)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_turns(conv_id: int | None, turns: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        for turn in turns:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(turn["loss_text"].encode())
            n_turns += 1
            loss_chars += len(turn["loss_text"])
            n_chars += len(turn["formatted"])
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    turns = (
        turn for batch in slice_batches(batches, "text") for turn in batch.to_pylist()
    )
    digests = (
        hash_turns(*conversation)
        for conversation in groupby(turns, itemgetter("conv_id"))
    )
    for rows in batched(digests, 4096):
        yield pa.record_batch(list(zip(*rows)), to_arrow_schema(_DIGESTS))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _count_tokens() -> Column:
    return (octet_length("ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens")
