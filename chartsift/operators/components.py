"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
is logarithmic in the length of a chain. Between steps, edges are range-partitioned by id and
contracted locally, which collapses chains of sequential ids in a single pass.

Throughout, an edge points from a ``node`` to a smaller id, its current ``root``.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, nullif

from chartsift.functions.shipping import register_module_by_value
from chartsift.operators.lookups import salted_join
from chartsift.sources.workspace import checkpoint_dataframe

register_module_by_value(__name__)

# Bounds a task's memory: about a million edges at Spark's default Arrow batch size.
_BATCHES_PER_CONTRACTION = 100


def find_connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    A component's root has no row of its own.
    """
    edges = _normalize_edges(id_pairs)
    while True:
        partitioned = edges.repartitionByRange("node", "root")
        edges = checkpoint_dataframe(
            partitioned.mapInArrow(_contract_partition, edges.schema)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint_dataframe(_large_star(edges)))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and is not itself a root."""
    return (
        edges.unpivot([], ["node", "root"], "role", "id")
        .groupBy("id")
        .agg(
            bool_or(col("role") == "node").alias("has_root"),
            count("*").alias("n_links"),
        )
        .filter("has_root AND n_links > 1")
        .isEmpty()
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least_root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum root of its current root, if there is one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, "root", "left")
    return joined.select(
        "node", coalesce("least_root", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    joined = salted_join(edges, _get_min_roots(edges), "node", "inner")
    member = coalesce(nullif("root", "least_root"), "node")
    return _normalize_edges(joined.select(member.alias("member"), "least_root"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        yield contract_to_stars(pa.concat_batches(chunk))


def contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each id directly to the minimum id of its component within the batch."""
    ids = pc.unique(pa.concat_arrays(edges.columns)).sort()
    nodes, roots = (pc.index_in(column, ids).to_numpy() for column in edges.columns)
    parent = np.arange(len(ids))
    while (parent[nodes] != parent[roots]).any():
        endpoints = parent[nodes], parent[roots]
        np.minimum.at(parent, np.maximum(*endpoints), np.minimum(*endpoints))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(ids)))
    return pa.record_batch(
        [ids.take(non_roots), ids.take(parent[non_roots])], schema=edges.schema
    )
