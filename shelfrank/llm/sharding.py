"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents start evenly distributed. In each round, they count their neighbours per shard and
request a move to a shard with more (Ugander and Backstrom, 2013). Requests are aggregated by
source, target and priority, and the lowest-priority ones are rejected until every shard is within
its quota. Unlinked documents never cut an edge, so they are assigned last to balance the shards.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfrank.llm.tables import rank_within_key
from shelfrank.operators.joins import join_dimension
from shelfrank.sources.scratch import materialize, materialize_and_cleanup

# These bound the two tables that are collected and broadcast: buckets and aggregated requests.
BUCKETS_PER_SHARD = 256
MAX_REQUEST_CELLS = 1 << 20


@dataclass(frozen=True)
class ShardSettings:
    """Sharding parameters.

    ``tolerance`` is the largest relative deviation from the mean shard size that a move may cause.
    """

    shards: int
    tolerance: float = 0.01
    rounds: int = 8

    def __post_init__(self):
        if self.shards < 1 or self.shards**2 > MAX_REQUEST_CELLS:
            raise ValueError(f"There can be 1 to {MAX_REQUEST_CELLS**0.5:.0f} shards.")


def _assign_buckets_to_shards(
    vertices: DataFrame, buckets: pa.Table, loads: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign buckets, largest first, to the least-loaded shard. Return assignments and loads."""
    buckets = buckets.sort_by([("size", "descending"), ("lot", "ascending")])
    load_heap = sorted((load, shard) for shard, load in enumerate(loads.tolist()))
    shards = np.zeros(len(buckets), np.int32)
    for i, size in enumerate(buckets["size"].to_pylist()):
        load, shards[i] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, load_heap[0][1]))
    bucket_shards = vertices.sparkSession.createDataFrame(
        pa.table({"lot": buckets["lot"], "shard": shards})
    )
    assignments = vertices.join(broadcast(bucket_shards), "lot").select(
        "doc_id", "size", "degree", "shard"
    )
    return assignments, loads + np.bincount(
        shards, buckets["size"].to_numpy(), len(loads)
    )


def _with_move_requests(
    assignments: DataFrame, edges: DataFrame, round_idx: int, num_priorities: int
) -> DataFrame:
    """Add a ``target`` shard and a priority (``ticket``) for documents that gain by moving.

    Rounds alternate between following neighbours with smaller and with larger ids. Otherwise two
    linked documents would swap shards indefinitely.
    """
    neighbours = assignments.selectExpr("doc_id AS other", "shard", "degree")
    can_follow = "other > doc_id" if round_idx % 2 else "other < doc_id"
    votes = (
        join_dimension(edges, neighbours, "other")
        .groupBy("doc_id", "shard")
        .agg(
            count("*").alias("votes"),
            F.min("degree").alias("least_degree"),
            bool_or(expr(can_follow)).alias("leads"),
        )
    )
    option = f"struct(votes, hash(doc_id, shard, {round_idx}) AS luck, shard, least_degree, leads)"
    options = votes.groupBy("doc_id").agg(collect_list(expr(option)).alias("options"))
    # Prioritize moves towards small groups, since a very large group cannot fit in one shard anyway.
    priority = "least(greatest(floor(log2(gain / best.least_degree)) + 10, 0), 15)"
    jitter = f"pmod(xxhash64(doc_id, {round_idx}), 1024) / 1024"
    return (
        assignments.join(options, "doc_id", "left")
        .withColumn(
            "best",
            expr("array_max(filter(options, o -> o.leads AND o.shard != shard))"),
        )
        .withColumn("here", expr("get(filter(options, o -> o.shard = shard), 0).votes"))
        .withColumn("gain", expr("best.votes - coalesce(here, 0)"))
        .selectExpr(
            *assignments.columns,
            "IF(gain > 0, best.shard, NULL) AS target",
            f"IF(gain > 0, int(({priority} + {jitter}) / 16 * {num_priorities}), NULL) AS ticket",
        )
    )


def _select_lowest_priority(
    shards: np.ndarray, sizes: np.ndarray, order: np.ndarray, required_sizes: np.ndarray
) -> np.ndarray:
    """Select each shard's first requests in ``order`` until they add up to its required size."""
    shards, sizes = shards[order], sizes[order]
    prefix_sums = np.cumsum(sizes) - sizes
    return order[
        prefix_sums - prefix_sums[np.searchsorted(shards, shards)]
        < required_sizes[shards]
    ]


def approve_moves(
    requests: pa.Table, loads: np.ndarray, unlinked_size: float, tolerance: float
) -> tuple[pa.Table, np.ndarray]:
    """Return the aggregated ``requests`` that fit the quotas, and the loads after those moves.

    Outgoing moves free capacity for incoming moves in the same round. Shards may fall below their
    quota as long as ``unlinked_size``, the total size of unlinked documents, covers the shortfall.
    """
    requests = requests.sort_by(
        [(name, "ascending") for name in ("ticket", "shard", "target")]
    )
    source, target, sizes = (
        requests[name].to_numpy() for name in ("shard", "target", "size")
    )
    by_source = np.argsort(source, kind="stable")
    by_target = np.argsort(target, kind="stable")
    mean = (loads.sum() + unlinked_size) / len(loads)
    max_loads = np.maximum(mean * (1 + tolerance), loads)
    min_load = mean * (1 - tolerance)
    approved = np.ones(len(requests), bool)
    while True:
        moved_sizes = sizes * approved
        inflow, outflow = (
            np.bincount(side, moved_sizes, len(loads)) for side in (target, source)
        )
        new_loads = loads + inflow - outflow
        rejected = _select_lowest_priority(
            target, moved_sizes, by_target, new_loads - max_loads
        )
        if (
            not len(rejected)
            and np.maximum(min_load - new_loads, 0).sum() > unlinked_size
        ):
            rejected = _select_lowest_priority(
                source, moved_sizes, by_source, np.minimum(min_load, loads) - new_loads
            )
        if not len(rejected):
            return requests.filter(approved).drop_columns("size"), new_loads
        approved[rejected] = False


def _propagate_shard_labels(
    df: DataFrame, links: DataFrame, settings: ShardSettings
) -> DataFrame:
    """Return the ``shard`` of each distinct ``doc_id``."""
    spark = df.sparkSession
    both_directions = "stack(2, a, b, b, a) AS (doc_id, other)"
    edges = materialize(
        links.toDF("a", "b").filter("a != b").selectExpr(both_directions).distinct()
    )
    vertices = materialize(
        df.groupBy("doc_id")
        .agg(F.sum(greatest("size", lit(0))).alias("size"))
        .join(edges.groupBy("doc_id").agg(count("*").alias("degree")), "doc_id", "left")
        .withColumn("linked", isnotnull("degree"))
        .withColumn(
            "lot", pmod(xxhash64("doc_id"), lit(BUCKETS_PER_SHARD * settings.shards))
        )
    )
    buckets = (
        vertices.groupBy("linked", "lot").agg(F.sum("size").alias("size")).toArrow()
    )
    linked_buckets = buckets.filter(buckets["linked"])
    unlinked_buckets = buckets.filter(pc.invert(buckets["linked"]))
    unlinked_size = unlinked_buckets["size"].to_numpy().sum()
    assignments, loads = _assign_buckets_to_shards(
        vertices.filter("linked"), linked_buckets, np.zeros(settings.shards)
    )

    request_keys = ["shard", "target", "ticket"]
    idle_rounds = 0
    num_priorities = min(MAX_REQUEST_CELLS // settings.shards**2, 1 << 14)
    for round_idx in range(settings.rounds):
        with_requests = materialize(
            _with_move_requests(assignments, edges, round_idx, num_priorities)
        )
        requests = (
            with_requests.dropna()
            .groupBy(request_keys)
            .agg(F.sum("size").alias("size"))
            .toArrow()
        )
        approved, loads = approve_moves(
            requests, loads, unlinked_size, settings.tolerance
        )
        moves = spark.createDataFrame(approved).withColumn("moves", lit(True))
        assignments = with_requests.join(
            broadcast(moves), request_keys, "left"
        ).selectExpr("doc_id", "size", "degree", "IF(moves, target, shard) AS shard")
        idle_rounds = 0 if len(approved) else idle_rounds + 1
        if idle_rounds == 2:
            break
    unlinked, _ = _assign_buckets_to_shards(
        vertices.filter("NOT linked"), unlinked_buckets, loads
    )
    return assignments.union(unlinked).select("doc_id", "shard")


def assign_shards(
    documents: DataFrame, links: DataFrame, settings: ShardSettings
) -> DataFrame:
    """Add a ``shard`` and a consecutive ``slot`` within it to rows with ``doc_id`` and ``size``.

    ``links`` has two id columns. Edge direction, duplicates, nulls, self-loops and unknown ids are
    ignored. A group too large for one shard fills one, and its other documents stay spread across
    the rest. Ties are broken by id hash, so the result is deterministic.

    A null size counts as 0. Rows with the same id share a shard but get separate slots. Rows with
    a null id are dropped. Other columns are preserved, except that existing ``shard`` and ``slot``
    columns are replaced. Empty input gives an empty result.
    """
    valid_df = documents.drop("shard", "slot").filter("doc_id IS NOT NULL")
    df = valid_df.select("doc_id", "size", struct("*").alias("all"))
    assignments = materialize_and_cleanup(
        df.sparkSession,
        lambda: join_dimension(
            df, _propagate_shard_labels(df, links, settings), "doc_id"
        ),
    )
    ranked = rank_within_key(
        assignments, "shard", ["doc_id"], "size", assignments.count() // settings.shards
    )
    return ranked.selectExpr("all.*", "shard", "rank AS slot")


def link_by_key(documents: DataFrame, key: str) -> DataFrame:
    """Link each document to the smallest id with the same ``key``. Skip null and unique keys."""
    min_ids = documents.groupBy(key).agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    linked = join_dimension(
        documents.select("doc_id", key), min_ids.filter("n > 1"), key
    )
    return linked.select("doc_id", "first")
