"""Test that tasks release their working memory so that reused workers do not accumulate it."""

import mmap
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from chartsift.llm.batches import make_arrow_udf, slice_batches
from tests.llm.corpus import create_documents_df


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_memory_is_released_after_last_slice():
    batch = pa.record_batch({"text": ["word " * 200] * 1000})
    initial_backend = pa.default_memory_pool().backend_name
    initial_rss = resident_bytes()
    for batch_slice in slice_batches(iter([batch]), "text"):
        temp_arrays = [pc.ascii_upper(batch_slice["text"]) for _ in range(200)]
        temp_arrays.clear()
    assert resident_bytes() - initial_rss < 20 << 20
    assert pa.default_memory_pool().backend_name == initial_backend


def test_arrow_udf_uses_system_allocator(spark):
    def get_allocator_name(texts: pa.Array) -> pa.Array:
        return pa.repeat(pa.default_memory_pool().backend_name, len(texts))

    allocator_df = create_documents_df(spark, [(1, "a")]).select(
        make_arrow_udf(spark, get_allocator_name, "string")("text")
    )
    assert allocator_df.collect() == [("system",)]
