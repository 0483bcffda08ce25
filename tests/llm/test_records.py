"""Tests for record files: round trips, framing, corruption and incomplete writes."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartsift.llm.queries import BYTE_TOKENIZER
from chartsift.llm.records import (
    CorruptRecordError,
    Record,
    frame_record,
    parse_records,
    read_records,
    write_records,
)
from chartsift.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    unpack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOCS = EDGE_CASE_DOCS + [(1000 - i, generate_text(i, i)) for i in range(100)]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(BYTE_TOKENIZER), end_id=0)


def test_edge_case_rows_round_trip_sorted_and_shuffled(
    spark, encoder, folder, tmp_path, as_if_large
):
    folder = folder / "with blank"
    write_records(
        with_conflicting_columns(create_documents_df(spark, DOCS)), encoder, folder
    )
    stored = [
        (row.doc_id, unpack_token_ids(row.ids), row.start)
        for row in read_records(folder).collect()
    ]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = [
        (doc_id, reference_tokenizer.encode(text or "").ids + [0])
        for doc_id, text in DOCS
    ]
    assert_same_rows([row[:2] for row in stored], expected)
    doc_ids, token_ids, offsets = zip(*stored)
    assert doc_ids[:2] == (None, None) and list(doc_ids[2:]) == sorted(doc_ids[2:])
    assert list(offsets) == [0, *accumulate(map(len, token_ids[:-1]))]

    files = sorted(tmp_path.rglob("*.records"))
    parsed_records = [
        record for file in files for record in parse_records(file.read_bytes())
    ]
    assert len(files) > 1 and [
        record.ids.tolist() for record in parsed_records
    ] == list(token_ids)

    shuffled = read_records(folder, shuffle_seed=3).collect()
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids), row.start) for row in shuffled], stored
    )
    assert [row.start for row in shuffled] != list(offsets)
    assert shuffled == read_records(folder, shuffle_seed=3).collect()


def test_frame_record_binary_layout():
    def with_checksum(content: bytes) -> bytes:
        crc = zlib.crc32(content)
        return content + struct.pack(
            "<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32
        )

    payload = struct.pack("<qBBII", -5, 1, 4, 70_000, 1)
    expected = with_checksum(struct.pack("<Q", 18)) + with_checksum(payload)
    assert frame_record(Record(-5, np.array([70_000, 1], "<u4"))) == expected


def test_parse_records_detects_bit_flips_and_truncation():
    # The corruption is synthetic.
    frame = frame_record(Record(1, np.array([5, 6, 7], "<u2")))
    flipped = [
        frame[:i] + bytes([frame[i] ^ 4]) + frame[i + 1 :] for i in range(len(frame))
    ]
    for corrupt_frame in flipped + [frame[:i] for i in range(1, len(frame))]:
        with pytest.raises(CorruptRecordError):
            list(parse_records(corrupt_frame))


def test_reads_only_files_in_latest_complete_index(spark, encoder, folder, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_records(folder)
    write_records(create_documents_df(spark, []), encoder, folder)
    assert read_records(folder).collect() == []
    write_records(create_documents_df(spark, [(1, "kept")]), encoder, folder)
    (file,) = tmp_path.rglob("*.records")
    file.with_name("part-00000000-lost-attempt.records").write_bytes(
        file.read_bytes()[:9]
    )
    folder.next_version().write_file("data/part-00000000-stopped-job.records", b"")
    assert [row.doc_id for row in read_records(folder).collect()] == [1]
