"""Utilities for processing Arrow batches in size-bounded slices within a Spark task."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use tens of times more memory than the slice itself.
SLICE_BYTES = 3 << 20
TOKEN_ID = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row ``k`` is ``values[bounds[k]:bounds[k + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Return a numeric view of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def astype(self, dtype: np.dtype) -> "Ragged":
        return Ragged(self.values.astype(dtype, copy=False), self.bounds)

    def opened_with(self, value: int) -> "Ragged":
        return Ragged(
            np.insert(self.values, self.bounds[:-1], value),
            lengths_to_offsets(self.lengths + 1),
        )

    def closed_with(self, value: int) -> "Ragged":
        return Ragged(
            np.insert(self.values, self.bounds[1:], value),
            lengths_to_offsets(self.lengths + 1),
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@contextmanager
def working_memory() -> Iterator[None]:
    """Share one allocator between Arrow and NumPy, releasing unused memory on entry and exit.

    Separate allocators each retain freed memory that the other cannot reuse. Spark reuses its
    Python workers, so a worker would otherwise retain the peak allocations of all earlier tasks.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()

    def switch_pool(pool: pa.MemoryPool) -> None:
        pa.set_memory_pool(pool)
        default_pool.release_unused()
        system_pool.release_unused()

    switch_pool(system_pool)
    try:
        yield
    finally:
        switch_pool(default_pool)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit a string or binary column to ``SLICE_BYTES`` per slice."""
    for batch in batches:
        for row_slice in slice_by_size(Ragged.of(batch[column]).lengths):
            with working_memory():
                yield batch[row_slice]


class WorkerCached:
    """A broadcast object, unpickled once per Python worker so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: object):
        self._cell = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self):
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a function over a string or binary array as an Arrow UDF.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it twice.
    """
    cached_func = WorkerCached(spark, func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_size(Ragged.of(values).lengths):
                with working_memory():
                    yield cached_func.get()(values[row_slice])

    return arrow_udf(apply, return_type).asNondeterministic()
