"""Tests that shards are balanced and linked documents are co-located where capacity allows."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from chartsift.llm.sharding import compute_route_quotas, shard_documents, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_balanced_and_contiguous(manifest, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in manifest if row.shard == i) for i in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(manifest)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(0, 3)), st.integers(1, 30)
    ),
    st.lists(st.integers(0, 20), min_size=4, max_size=4),
)
def test_quotas_respect_capacity_and_only_limit_moves_to_full_shards(
    requests, headroom
):
    loads = [
        sum(n for (source, _), n in requests.items() if source == i) for i in range(4)
    ]
    capacities = [load + extra for load, extra in zip(loads, headroom)]
    quotas = compute_route_quotas(requests, capacities)
    for (source, target), n in quotas.items():
        assert 0 <= n <= requests[source, target]
        loads[source] -= n
        loads[target] += n
    assert all(load <= capacity for load, capacity in zip(loads, capacities))
    assert all(
        n == requests[route] or loads[route[1]] == capacities[route[1]]
        for route, n in quotas.items()
    )


def test_duplicates_are_colocated_and_oversized_group_spans_few_shards(
    spark, as_if_large
):
    texts = ["flood"] * 200 + ["large"] * 40 + [f"small {k // 3}" for k in range(90)]
    rows = list(enumerate(texts + [f"single {k}" for k in range(273)]))
    manifest = shard_documents(create_documents_df(spark, rows), n_shards=8).collect()
    assert_balanced_and_contiguous(manifest, 8)
    shard_counts_by_text = defaultdict(Counter)
    for row in manifest:
        shard_counts_by_text[rows[row.doc_id][1]][row.shard] += 1
    oversized_counts = shard_counts_by_text.pop("flood")
    assert max(oversized_counts.values()) >= 60 and len(oversized_counts) <= 5
    assert all(len(shard_counts) == 1 for shard_counts in shard_counts_by_text.values())


def test_explicit_links_give_low_edge_cut_without_spare_capacity(spark):
    rng = random.Random(0)
    edges = [
        (i, i // 20 * 20 + rng.randrange(20)) for i in range(240) for _ in range(4)
    ]
    links_df = spark.createDataFrame(
        [*edges, (1, None), (2, 999)], "doc_id bigint, other bigint"
    )
    docs_df = create_documents_df(spark, [(i, str(i)) for i in range(240)])
    manifest = shard_documents(docs_df, 4, links_df, min_progress=0.1).collect()
    assert_balanced_and_contiguous(manifest, 4)
    shard_by_doc = {row.doc_id: row.shard for row in manifest}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.25 * len(edges)


def test_all_edge_case_rows_are_sharded_independently_of_input_order(spark, folder):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    manifest_df = shard_documents(docs_df, n_shards=4)
    assert_balanced_and_contiguous(manifest_df.collect(), 4)
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(manifest_df.select("doc_id", "size"), expected_sizes)
    assert_same_rows(
        manifest_df,
        shard_documents(
            create_documents_df(spark, EDGE_CASE_DOCS[::-1], 1), n_shards=4
        ),
    )
    stored_df = spark.read.parquet(write_shards(docs_df, manifest_df, folder))
    assert_same_rows(
        stored_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS],
    )
    assert_same_rows(
        *(df.select("doc_id", "shard", "slot") for df in (stored_df, manifest_df))
    )


def test_fewer_rows_than_shards(spark):
    assert shard_documents(create_documents_df(spark, []), n_shards=40).collect() == []
    manifest_df = shard_documents(
        create_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")]), n_shards=40
    )
    assert_same_rows(manifest_df.select("shard", "slot"), [(0, 0), (1, 0), (2, 0)])
