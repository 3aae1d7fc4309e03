"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each iteration reconnects nodes to the smallest node in their neighbourhood, until every component
is a star rooted at its smallest node. The iteration count is logarithmic in component size, even
for a chain, and no step collects a node's full adjacency list.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from shelfrank.operators.joins import join_dimension
from shelfrank.sources.scratch import materialize

# Approximate number of edges that a task contracts at a time.
TASK_EDGES = 500_000

_EDGES_SCHEMA = "node bigint, smaller bigint"


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= TASK_EDGES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into stars with the same connectivity, to reduce iterations."""
    for batch in _coalesce_batches(batches):
        endpoints = np.stack([batch["node"].to_numpy(), batch["smaller"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        is_leaf = nodes[root] != nodes
        yield pa.record_batch({"node": nodes[is_leaf], "smaller": nodes[root][is_leaf]})


def _with_min_neighbour(df: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("smaller")).toDF(column, "least")
    return join_dimension(df, min_neighbours, column, "left").withColumn(
        "least", coalesce("least", column)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(edges, edges, "smaller").selectExpr(
        "node", "least AS smaller"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(edges, edges, "node").selectExpr(
        "IF(smaller = least, node, smaller) AS node", "least AS smaller"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, smaller, 0) AS (id, upwards)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("upwards").alias("up"), count("*").alias("total")
    )
    return degrees.filter("up > 0 AND total > 1").isEmpty()


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to the smallest node id in its ``component``.

    ``raw_edges`` has two columns of 64-bit ids; edge direction and duplicates are ignored.
    """
    edges = raw_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS smaller")
    )
    num_partitions = max(1, math.ceil(edges.count() / TASK_EDGES))
    while True:
        edges = materialize(
            edges.coalesce(num_partitions).mapInArrow(_contract_batches, _EDGES_SCHEMA)
        )
        if _is_star_forest(edges):
            roots = edges.select("smaller").distinct().select("smaller", "smaller")
            return edges.union(roots).toDF("node", "component")
        edges = _small_star(_large_star(edges).distinct()).distinct()
