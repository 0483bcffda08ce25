"""Co-locate linked documents in shards of equal row count using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
In each iteration, a join finds the shard holding most of each linked document's neighbours.
Proposed moves are counted per shard pair, each pair gets a quota that respects shard capacity, and
the moves with the highest gain are applied. Unlinked documents fill the remaining capacity last.

Only ids and digests are shuffled, and all row numbering is range-partitioned, so no single task has
to process an entire shard or large group.
"""

import math
from collections import Counter, defaultdict
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from chartsift.functions.arrays import binary_search_last
from chartsift.functions.columns import complex_literal
from chartsift.operators.lookups import SaltedJoiner, salted_join
from chartsift.operators.numbering import number_rows
from chartsift.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import INT, LONG, build_schema
from chartsift.sources.workspace import checkpoint_dataframe

# Limits the data collected and broadcast, which is one count per shard pair.
MAX_SHARDS = 1000
ROW_OVERHEAD_BYTES = 16

Route = tuple[int, int]


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    min_progress: float = 0.001,
) -> DataFrame:
    """Build a manifest assigning each row a ``shard`` and a contiguous, zero-based ``slot`` in it.

    Shard row counts differ by at most one. Identical texts are linked, as are the id pairs in the
    two columns of ``links``; a group larger than a shard has to be split. Iteration stops after two
    consecutive iterations reduce the edge cut by no more than the fraction ``min_progress``.

    The manifest also includes ``doc_id``, ``size`` (text bytes plus 16), ``text_crc32`` and
    ``text_key``. Every row is assigned, even with a null or duplicate id, and null text is treated
    as empty. A link refers to the first row with that id. Links to unknown or null ids are ignored,
    as are other columns. The result is independent of input order and partitioning.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be from 1 to {MAX_SHARDS}")
    metadata = docs.select(
        "doc_id",
        (octet_length(_text_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        _text_key(),
    )
    # The hash interleaves sources; the partition id lets range boundaries split exact duplicates.
    sort_columns = {"mixed": xxhash64("doc_id"), "origin": spark_partition_id()}
    rows = checkpoint_dataframe(metadata.withColumns(sort_columns))
    rows, n_rows = number_rows(rows, ["mixed", "doc_id", "text_key", "origin"])
    rows = rows.withColumnRenamed("rn", "node")
    capacities = [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]
    edges = (
        _build_duplicate_edges(rows)
        if links is None
        else _build_duplicate_edges(rows).union(_links_to_edges(links, rows))
    )
    assigned = _assign_remaining_rows(
        rows, propagate_labels(edges, capacities, min_progress), capacities
    )
    numbered, _ = number_rows(assigned, ["shard", "node"])
    slot = (
        col("rn")
        - 1
        - complex_literal([0, *accumulate(capacities)], "array<bigint>")[col("shard")]
    )
    return numbered.select(*metadata.columns, "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, manifest: DataFrame, folder: Folder) -> str:
    """Write ids and texts as Parquet, partitioned by shard and sorted by slot. Return the path."""
    texts = docs.select(_text_key(), _text_bytes().cast("string").alias("text"))
    joined = salted_join(
        manifest, texts.dropDuplicates(["text_key"]), "text_key", "inner"
    )
    path = folder.next_version().path
    sorted_docs = joined.select("shard", "slot", "doc_id", "text").orderBy(
        "shard", "slot"
    )
    sorted_docs.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy("shard").parquet(
        path
    )
    return path


def propagate_labels(
    edges: DataFrame, capacities: list[int], min_progress: float
) -> DataFrame:
    """Return the ``shard`` of each ``node`` co-located with a neighbour, within shard capacities.

    Nodes are ranked by degree and initially assigned round-robin, so the hubs of large groups start
    in different shards. The assignment with the smallest edge cut is returned. Nodes with no
    neighbour in their shard are omitted, since they can go anywhere without increasing the cut.
    """
    src, dst = edges.columns
    symmetric_edges = edges.select(
        stack(lit(2), src, dst, dst, src).alias("node", "neighbour")
    )
    adjacency = checkpoint_dataframe(
        symmetric_edges.filter("node != neighbour").distinct()
    )
    neighbour_joiner = SaltedJoiner(adjacency, "neighbour")
    degrees = adjacency.groupBy("node").agg((-F.count("*")).alias("fewer_links"))
    ranked, _ = number_rows(degrees, ["fewer_links", "node"])
    shard = ((col("rn") - 1) % len(capacities)).cast("int")
    assignments = ranked.select("node", col("rn").alias("rank"), shard.alias("shard"))
    best, min_cut, n_stalled = None, math.inf, 0
    for iteration in count():
        proposals = checkpoint_dataframe(
            _propose_moves(
                adjacency, neighbour_joiner, assignments, upwards=iteration % 2 == 0
            )
        )
        route_stats = (
            proposals.groupBy("shard", "target")
            .agg(F.count("*"), F.sum("cut"))
            .collect()
        )
        edge_cut = sum(n_cut for *_, n_cut in route_stats)
        n_stalled = 0 if edge_cut < min_cut * (1 - min_progress) else n_stalled + 1
        if edge_cut < min_cut:
            best, min_cut = proposals, edge_cut
        if edge_cut == 0 or n_stalled == 2:
            break
        assignments = _apply_moves(
            proposals,
            {(shard, target): n for shard, target, n, _ in route_stats},
            capacities,
        )
    return best.filter("kept > 0").select("node", "shard")


def compute_route_quotas(
    route_counts: dict[Route, int], capacities: list[int]
) -> dict[Route, int]:
    """Compute how many of the proposed moves are allowed for each (source, target) shard pair.

    ``route_counts`` must also include nodes that stay in their shard. Each pair of shards first
    swaps equal numbers of nodes. Free capacity, including that released by outgoing nodes, is then
    allocated proportionally among the remaining proposals.
    """
    free_slots = list(capacities)
    quotas = {}
    sources = defaultdict(list)
    for (shard, target), n in sorted(route_counts.items()):
        free_slots[shard] -= n
        if shard != target:
            quotas[shard, target] = min(n, route_counts.get((target, shard), 0))
            sources[target].append(shard)
    changed = True
    while changed:
        changed = False
        for target, shards in sources.items():
            pending = [
                route_counts[shard, target] - quotas[shard, target] for shard in shards
            ]
            total_pending = sum(pending)
            for shard, n in zip(shards, pending):
                if n and free_slots[target]:
                    allocation = min(n, -(-n * free_slots[target] // total_pending))
                    quotas[shard, target] += allocation
                    free_slots[target] -= allocation
                    free_slots[shard] += allocation
                    changed = True
                total_pending -= n
    return quotas


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _text_key() -> Column:
    return unhex(sha2(_text_bytes(), 256)).alias("text_key")


def _build_duplicate_edges(rows: DataFrame) -> DataFrame:
    """Link each duplicate to the first row with the same text, forming a star, not a clique."""
    centres = rows.groupBy("text_key").agg(
        F.min("node").alias("centre"), F.count("*").alias("n")
    )
    centres = checkpoint_dataframe(centres.filter("n > 1"))
    return salted_join(rows, centres, "text_key", "inner").select("node", "centre")


def _links_to_edges(links: DataFrame, rows: DataFrame) -> DataFrame:
    node_lookup = rows.groupBy("doc_id").agg(F.min("node"))
    links = edges = links.toDF("one", "other")
    for endpoint in links.columns:
        edges = salted_join(
            edges,
            node_lookup.toDF(endpoint, f"{endpoint}_node"),
            endpoint,
            "inner",
            links,
        )
    return edges.select("one_node", "other_node")


def _propose_moves(
    adjacency: DataFrame,
    neighbour_joiner: SaltedJoiner,
    assignments: DataFrame,
    upwards: bool,
) -> DataFrame:
    """Compute each node's ``target`` shard, ``gain``, and current ``kept`` and ``cut`` edge counts.

    Two neighbours moving simultaneously would just swap shards. To prevent this, iterations
    alternate between following only higher-ranked neighbours and only lower-ranked ones.
    """
    neighbours = assignments.toDF("neighbour", "rank", "shard")
    candidate = struct("votes", (-col("top")).alias("pull"), "top", "bottom", "shard")
    candidates = (
        neighbour_joiner.join(adjacency, neighbours, "inner")
        .groupBy("node", "shard")
        .agg(
            F.count("*").alias("votes"),
            F.min("rank").alias("top"),
            F.max("rank").alias("bottom"),
        )
        .groupBy("node")
        .agg(collect_list(candidate).alias("options"), F.sum("votes").alias("degree"))
    )
    best = array_max("options")
    internal_degree = zeroifnull(
        get(F.filter("options", lambda x: x.shard == col("shard")), 0).votes
    )
    can_move = best.top < col("rank") if upwards else best.bottom > col("rank")
    return assignments.join(candidates, "node").select(
        *assignments.columns,
        when(can_move, best.shard).otherwise(col("shard")).alias("target"),
        (best.votes - internal_degree).alias("gain"),
        best.pull.alias("pull"),
        internal_degree.alias("kept"),
        (col("degree") - internal_degree).alias("cut"),
    )


def _apply_moves(
    proposals: DataFrame, route_counts: dict[Route, int], capacities: list[int]
) -> DataFrame:
    """Apply proposed moves up to the quotas, prioritising highest gain, then smallest group."""
    oversubscribed = {
        route: n
        for route, n in compute_route_quotas(route_counts, capacities).items()
        if n < route_counts[route]
    }
    if not oversubscribed:
        return proposals.select("node", "rank", col("target").alias("shard"))
    offsets = accumulate(
        (route_counts[route] for route in sorted(oversubscribed)), initial=0
    )
    limits = [
        (*route, offset + oversubscribed[route])
        for route, offset in zip(sorted(oversubscribed), offsets)
    ]
    schema = build_schema(shard=INT, target=INT, last_admitted=LONG)
    join_keys = ["shard", "target"]
    limits = broadcast(create_local_dataframe(proposals.sparkSession, limits, schema))
    candidates = proposals.join(limits, join_keys).withColumn("loss", -col("gain"))
    candidates, _ = number_rows(candidates, [*join_keys, "loss", "pull", "node"])
    capped = candidates.selectExpr(
        "node", "rank", "IF(rn <= last_admitted, target, shard) AS shard"
    )
    return capped.union(
        proposals.join(limits, join_keys, "left_anti").select("node", "rank", "target")
    )


def _assign_remaining_rows(
    rows: DataFrame, assignments: DataFrame, capacities: list[int]
) -> DataFrame:
    """Return all rows with a ``shard``, filling free capacity in order with the unassigned rows.

    These are sorted by text key, so the rest of an oversized duplicate group spans few shards.
    """
    shard_counts = Counter(dict(assignments.groupBy("shard").count().collect()))
    free_offsets = accumulate(
        (n - shard_counts[shard] for shard, n in enumerate(capacities[:-1])), initial=0
    )
    starts = [{"shard": shard, "before": n} for shard, n in enumerate(free_offsets)]
    starts = complex_literal(starts, "array<struct<shard: int, before: bigint>>")
    unassigned, _ = number_rows(
        rows.join(assignments, "node", "left_anti"), ["text_key", "node"]
    )
    shard = binary_search_last(starts, lambda start: start.before < col("rn")).shard
    return rows.join(assignments, "node").unionByName(
        unassigned.withColumn("shard", shard).drop("rn")
    )
