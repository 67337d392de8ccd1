"""Distributed connected components for graphs too large for a single machine.

Edges are rewired by alternating large-star and small-star steps (Kiveris et al., Connected
Components in MapReduce and Beyond, SoCC 2014) until each component is a star around its minimum node.
Each step is a partial aggregation and a join, so no task collects all neighbours of a high-degree node.
Between rounds, edges are contracted locally within each partition, which eliminates most rounds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.batches import Batches
from staywise.sources.storage import stage_as_parquet

EDGES_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum reachable node. Root nodes are omitted.

    ``edges`` has two long columns. Direction, self-loops, duplicate edges and null endpoints are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    oriented, converged = _contract_partitions(
        valid_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    while not converged:
        oriented, converged = _contract_partitions(
            _small_star(stage_as_parquet(_large_star(oriented)))
        )
    return oriented.withColumnRenamed("other", "component")


def with_component(
    nodes: DataFrame, components: DataFrame, node: str = "node"
) -> DataFrame:
    """Add the ``component`` of the ``node`` column, using the output of :func:`connected_components`."""
    lookup = components.select(
        F.col("node").alias(node), F.col("component").alias("least")
    )
    joined = nodes.join(lookup, node, "left")
    return joined.withColumn("component", F.coalesce("least", node)).drop("least")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Materialize each node's minimum neighbour; Spark cannot split a skewed join on an aggregation."""
    return stage_as_parquet(edges.groupBy("node").agg(F.min("other").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    joined = edges.join(min_neighbours, "other", "left")
    return joined.select("node", F.coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, upper)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(upper) AND count(*) > 1").alias("busy")
    )
    return node_flags.filter("busy").count() == 0


def _contract_partitions(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Contract each partition into stars; return the new edges and whether they form a star forest."""
    staged_edges = stage_as_parquet(edges)
    max_edges = EDGES_PER_CONTRACTION
    n_partitions = staged_edges.count() // max_edges + 1

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield _build_local_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _build_local_stars(pa.concat_batches(buffer))

    stars = stage_as_parquet(
        staged_edges.coalesce(n_partitions).mapInArrow(
            contract_partition, staged_edges.schema
        )
    )
    return stars, n_partitions == 1 or _is_star_forest(stars)


def _build_local_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find on a batch and return an edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique([edges["node"], edges["other"]], return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[root[is_non_root]]}
    )
