"""Test the corpus queries and pipeline against brute-force references on the generated tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from chartsift.llm import queries
from chartsift.llm.secret_scan import KINDS, PATTERNS, find_pattern_spans
from chartsift.llm.tokenizing import get_tokenizer_path
from tests.by_hand import group_by
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.llm.test_vectors import (
    reference_duplicate_groups,
    check_order_and_compute_recall,
)
from tests.support import assert_same_rows, read_table


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in read_table(sample, "documents"))
    )


@pytest.fixture(scope="module")
def vectors(large_sample):
    rows = sorted(read_table(large_sample, "embeddings"), key=lambda row: row["vec_id"])
    return [np.array([row[name] for row in rows]) for name in ("embedding", "label")]


def reference_token_ids(
    texts: dict, tokenizer_name: str, eos_id: int
) -> dict[int, np.ndarray]:
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        list(texts.values())
    )
    return {
        doc_id: np.array([*encoding.ids, eos_id], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def reference_near_duplicates(texts: dict) -> list[tuple[int, str, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_components(fingerprints.values())
    min_doc_ids = {
        groups[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    return [
        (doc_id, f"{value % 2**64:016x}", min_doc_ids[groups[value]])
        for doc_id, value in fingerprints.items()
    ]


def assert_valid_packing(pieces, texts: dict) -> None:
    pieces_by_doc = group_by(sorted(pieces), lambda piece: piece.doc_id)
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, ids in reference_token_ids(texts, queries.WORD_TOKENIZER, 2).items():
        *starts, end = accumulate(
            (piece.length for piece in pieces_by_doc[doc_id]), initial=0
        )
        checksums = map(zlib.crc32, np.split(ids, starts[1:]))
        actual = [(piece.start, piece.ids_crc32) for piece in pieces_by_doc[doc_id]]
        assert actual == list(zip(starts, checksums)) and end == len(ids)
    capacity = sum({piece.sequence_id: piece.tier for piece in pieces}.values())
    assert 0 <= capacity - sum(piece.length for piece in pieces) < 4096


def test_toxicity_on_held_out_documents(spark, sample, texts):
    rows = queries.toxicity_scores(spark, sample).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in texts
    ]
    assert_same_rows([row[:2] for row in rows], expected_split)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    labels = {row["doc_id"]: row["toxic"] for row in read_table(sample, "labels")}
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[0, 1] <= 1
        and confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    )


def test_balanced_shards(spark, sample, texts):
    rows = queries.balanced_shards(spark, sample).collect()
    assert_balanced_and_contiguous(rows, 40)
    expected = [
        (k, len(t.encode()) + 16, zlib.crc32(t.encode()), "rows")
        for k, t in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    groups = group_by(rows, lambda row: texts[row.doc_id]).values()
    assert all(
        len({row.shard for row in group}) == 1 for group in groups if len(group) <= 20
    )


def test_simhash_groups(spark, sample, texts):
    assert_same_rows(
        queries.simhash_groups(spark, sample), reference_near_duplicates(texts)
    )


def test_packed_pieces(spark, sample, texts):
    assert_valid_packing(queries.packed_pieces(spark, sample).collect(), texts)


def test_nearest_neighbours(spark, large_sample, vectors):
    neighbours = queries.nearest_neighbours(spark, large_sample).collect()
    assert (
        check_order_and_compute_recall(
            neighbours, vectors[0], range(0, len(vectors[0]), 100)
        )
        >= 0.95
    )


def test_token_records(spark, sample, texts):
    ids = reference_token_ids(texts, queries.BYTE_TOKENIZER, 0).values()
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert_same_rows(queries.token_records(spark, sample), expected)


def test_secret_findings(spark, sample, texts):
    rows = sorted(queries.secret_findings(spark, sample).collect())
    full_matches = find_pattern_spans(pa.array(texts.values()), with_lead=True)
    for row, spans in zip(rows, full_matches, strict=True):
        spans.sort(key=lambda span: (span.start, KINDS.index(span.kind)))
        expected_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert list(row[1:4]) == [
            sum(span.kind == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert sum("tagged" in row.spans for row in rows) <= 2


def test_secret_assignment_span_starts_at_keyword(spark, folder):
    # These credentials are synthetic test data.
    cases = [
        ("é🙂 Token = '0123456789abcdef'", (1, 0, 1), "assign:3:28,hex:12:28"),
        ("my_apikey:AKIAMADEUPMADEUPXX", (1, 1, 0), "assign:3:28,access:10:28"),
        ("passwd=short\nSECRET=twelve_chars", (1, 0, 0), "assign:13:32"),
        (None, (0, 0, 0), ""),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    docs_df.write.parquet((folder / "documents.parquet").path)
    rows = sorted(queries.secret_findings(spark, folder.path).collect())
    for row, (_, counts, expected_spans) in zip(rows, cases, strict=True):
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(span for span in row.spans.split(",") if "tagged" not in span)
            == expected_spans
        )


def test_embedding_groups(spark, large_sample, vectors):
    assert_same_rows(
        queries.embedding_groups(spark, large_sample),
        reference_duplicate_groups(*vectors, 0.93),
    )


def test_piece_round_trip(spark, sample, texts):
    reference = SentencePieceProcessor(get_tokenizer_path(queries.PIECE_MODEL))
    expected = []
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_bos=True, add_eos=True)
        contents = np.array(ids, "<u4"), reference.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(part).hexdigest() for part in contents))
        )
    assert_same_rows(queries.piece_round_trip(spark, sample), expected)


def run_stages(spark, docs_df, data_dir: str, folder) -> list[list]:
    """Run the pipeline stages in order and return the output rows of each."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes or name == "packing"
        result_df.write.parquet((folder / name).path)
        docs_df = spark.read.parquet((folder / name).path)
        results.append(docs_df.collect())
    return results


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, sample, folder):
    docs_df = queries.read_table(spark, sample, "documents")
    *stage_outputs, pieces = run_stages(spark, docs_df, sample, folder)
    non_toxic, deduplicated, redacted = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs
    )
    outcome_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in read_table(sample, "labels")
    )
    assert (
        outcome_counts[0, False] <= 1
        and outcome_counts[1, False] >= 4 * outcome_counts[1, True]
    )
    assert sorted(deduplicated) == sorted(
        {min_doc_id for *_, min_doc_id in reference_near_duplicates(non_toxic)}
    )
    secrets_before, secrets_after = (
        find_pattern_spans(pa.array(texts.values()))
        for texts in (deduplicated, redacted)
    )
    changed = [redacted[doc_id] != text for doc_id, text in deduplicated.items()]
    assert (
        any(secrets_before)
        and not any(secrets_after)
        and changed == list(map(bool, secrets_before))
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1])
    assert_valid_packing(pieces, redacted)
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows_and_labels(spark, folder, rows):
    labels = [(50, 0), (50, 0), (50, None), (None, 1), (0, 1), (4, 0), (777, 1)]
    labels = spark.createDataFrame(labels if rows else [], "doc_id bigint, toxic int")
    labels.write.parquet((folder / "labels.parquet").path)
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("bigint"))
    non_toxic, deduplicated, redacted, pieces = run_stages(
        spark, docs_df, folder.path, folder
    )
    assert len(non_toxic) == len(rows)
    assert len(deduplicated) == len({reference_fingerprint(text) for _, text in rows})
    assert_same_rows(redacted, deduplicated)
    assert sum(piece.start == 0 for piece in pieces) == len(deduplicated)
