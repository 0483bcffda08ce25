"""Store token ids in files of length-delimited, checksummed records, indexed for random access.

Record layout (all integers are little-endian)::

    uint64 length of the payload | uint32 masked CRC-32 of those 8 bytes
    payload                      | uint32 masked CRC-32 of the payload

The payload contains the ``doc_id`` (int64), its not-null flag (one byte), the token id width in
bytes (one byte, 2 or 4) and the token ids. Checksums are masked by rotating them and adding a
constant, so that they stay reliable over data that itself contains checksums.

Each task attempt writes a uniquely named file. The index is a Parquet table that Spark commits
last, and only the files it references belong to the dataset. A lost executor or a speculative
task therefore leaves at most an orphan file that is never read.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, xxhash64

from chartsift.llm.batches import (
    TOKEN_ID,
    WorkerCached,
    slice_by_size,
    lengths_to_offsets,
    slice_batches,
)
from chartsift.llm.tokenizing import TextEncoder
from chartsift.sources.folders import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS, Folder
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import LONG, TEXT, build_schema

INDEX = build_schema(
    doc_id=LONG, file=TEXT, offset=LONG, n_bytes=LONG, start_in_file=LONG, n_tokens=LONG
)
READ_TASK_BYTES = 32 << 20

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
_CRC_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


class Record(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def write_records(docs: DataFrame, encoder: TextEncoder, folder: Folder) -> None:
    """Write one record per row, in ascending ``doc_id`` order, as a new version in ``folder``.

    The folder must be on a file system that Arrow can access from the executors. Null ids sort
    first, rows with duplicate ids are all kept and ordered by text hash, and null text is treated
    as empty. Other columns are ignored. Empty input produces an empty index and no record files.
    """
    version = folder.next_version()
    version.write_file("data/_STARTED", "")
    # The partition id lets range partitioning split exact duplicates, and is stable across retries.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    write_partition = partial(
        _write_file, (version / "data").uri, WorkerCached(docs.sparkSession, encoder)
    )
    index_df = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .select("doc_id", "text")
        .mapInArrow(write_partition, INDEX)
    )
    index_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet((version / "index").path)


def read_records(folder: Folder, shuffle_seed: int | None = None) -> DataFrame:
    """Read the records of the latest complete version by offset and verify their checksums.

    Returns ``doc_id``, ``ids`` and ``start``, the number of tokens stored before the record. Rows
    are in storage order, or in a random order determined by ``shuffle_seed``.
    """
    version = folder.latest_version(f"index/{SUCCESS_MARKER}")
    if version is None:
        raise FileNotFoundError(f"no complete set of records in {folder.path}")
    spark = folder.spark
    index_df = spark.read.schema(INDEX).parquet((version / "index").path)
    # Collects one row per writer task, which also bounds the size of the broadcast below.
    file_stats = sorted(
        index_df.groupBy("file").agg(F.sum("n_tokens"), F.sum("n_bytes")).collect()
    )
    file_starts = zip(
        (name for name, *_ in file_stats),
        accumulate((n for _, n, _ in file_stats), initial=0),
    )
    file_starts_df = create_local_dataframe(
        spark, file_starts, build_schema(file=TEXT, file_start=LONG)
    )
    n_tasks = math.ceil(sum(n_bytes for *_, n_bytes in file_stats) / READ_TASK_BYTES)
    sort_keys = ["file", "offset"]
    if shuffle_seed is not None:
        sort_keys.insert(0, xxhash64(lit(shuffle_seed), "start"))
    return (
        index_df.join(broadcast(file_starts_df), "file")
        .withColumn("start", col("file_start") + col("start_in_file"))
        .select("file", "offset", "n_bytes", "start")
        .repartitionByRange(max(n_tasks, len(file_stats), 1), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_read_at_offsets, (version / "data").uri),
            "doc_id bigint, start bigint, ids binary",
        )
    )


def frame_record(record: Record) -> bytes:
    doc_id, ids = record
    payload = (
        struct.pack(_HEADER, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def parse_records(content: bytes) -> Iterator[Record]:
    """Parse a file's bytes, or any sequence of complete records, without using the index."""
    remaining = memoryview(content)
    while remaining:
        length, remaining = _read_and_verify(remaining, struct.calcsize(_LENGTH))
        payload, remaining = _read_and_verify(
            remaining, *struct.unpack(_LENGTH, length)
        )
        doc_id, has_id, width = struct.unpack_from(_HEADER, payload)
        ids = np.frombuffer(payload[struct.calcsize(_HEADER) :], f"<u{width}")
        yield Record(doc_id if has_id else None, ids)


def _masked_checksum(content: bytes | memoryview) -> bytes:
    crc = zlib.crc32(content)
    return struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _read_and_verify(content: memoryview, size: int) -> tuple[memoryview, memoryview]:
    """Verify the first ``size`` bytes and return them with the bytes following their checksum."""
    end = size + struct.calcsize(_CHECKSUM)
    if content[size:end] != _masked_checksum(content[:size]):
        raise CorruptRecordError("a record is cut off or does not match its checksum")
    return content[:size], content[end:]


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_file(
    uri: str, encoder: WorkerCached, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file and yield their index rows."""
    slices = slice_batches(batches, "text")
    if (first_batch := next(slices, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.records"
    file_system, path = _locate(uri)
    n_tokens = 0
    with file_system.open_output_stream(f"{path}/{file_name}") as sink:
        for batch in chain([first_batch], slices):
            ids = encoder.get().encode(batch["text"])
            frames = list(
                map(frame_record, map(Record, batch["doc_id"].to_pylist(), ids))
            )
            offsets = sink.tell() + lengths_to_offsets(list(map(len, frames)))
            sink.write(b"".join(frames))
            location_cols = (
                pa.repeat(file_name, len(batch)),
                offsets[:-1],
                np.diff(offsets),
            )
            token_cols = n_tokens + ids.bounds[:-1], ids.lengths
            yield pa.record_batch(
                [batch["doc_id"], *location_cols, *token_cols], INDEX.names
            )
            n_tokens += len(ids.values)


def _read_at_offsets(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _locate(uri)
    for batch in batches:
        for row_slice in slice_by_size(batch["n_bytes"].to_numpy()):
            records = []
            for file_name, offset, n_bytes in _coalesce_read_ranges(batch[row_slice]):
                with file_system.open_input_file(f"{path}/{file_name}") as source:
                    content = source.read_at(n_bytes, offset)
                if len(content) < n_bytes:
                    raise CorruptRecordError(
                        f"{file_name} is shorter than its index says"
                    )
                records.extend(parse_records(content))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [record.doc_id for record in records], pa.int64()
                    ),
                    "start": batch["start"][row_slice],
                    "ids": pa.array(
                        [record.ids.astype(TOKEN_ID).tobytes() for record in records]
                    ),
                }
            )


def _coalesce_read_ranges(index: pa.RecordBatch) -> Iterator[tuple[str, int, int]]:
    """Merge contiguous records into single reads, yielding each one's file, offset and size."""
    file_names = index["file"].to_numpy(zero_copy_only=False)
    starts = index["offset"].to_numpy()
    ends = starts + index["n_bytes"].to_numpy()
    boundaries = (
        np.flatnonzero((file_names[1:] != file_names[:-1]) | (starts[1:] != ends[:-1]))
        + 1
    )
    for start_row, end_row in pairwise([0, *boundaries, len(index)]):
        yield file_names[start_row], int(starts[start_row]), int(
            ends[end_row - 1] - starts[start_row]
        )
