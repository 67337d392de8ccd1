"""Cluster each bucket's similar sets into connected components without enumerating all pairs.

1. Compare every member of a bucket with a single hub node. This resolves most near-duplicate
   clusters, regardless of size, with one comparison per member.
2. Run an exact search on buckets whose other members still span multiple components. Sets that
   share too few shingles with other components to reach the threshold are pruned, which eliminates
   buckets caused by a shared passage. The remaining sets are compared one block pair at a time, in
   tasks of bounded size, and only across components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm import ragged
from staywise.llm.components import connected_components, with_component
from staywise.sources.storage import stage_as_parquet

BLOCK_SHINGLES = 2**17

# For each node kind, the kinds it is compared with: 0 = non-core node, 1 = non-core anchor,
# 2 = core node, 3 = core anchor.
_COMPARABLE_KINDS = [[1, 3], [0, 1, 2, 3], [1], [0, 1]]


def find_similar_components(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``shingle_sets``.

    ``shingle_sets`` holds each node's distinct ``shingles``. ``members`` lists the nodes in each
    ``bucket``, with one designated as its ``hub``. Two nodes in a bucket share a component if their
    Jaccard similarity is at least ``threshold_pct`` percent, and nodes share a component only if a
    path of such pairs connects them.
    """
    members = members.filter("node != hub")
    hub_components = connected_components(
        _link_to_hubs(members, shingle_sets, threshold_pct)
    )
    nodes = with_component(shingle_sets.select("node"), hub_components)
    unresolved = stage_as_parquet(
        _find_unresolved_members(with_component(members, hub_components))
    )
    if unresolved.count() == 0:
        return nodes

    unresolved_sets = shingle_sets.join(
        unresolved.select("node", "component").distinct(), "node"
    )
    candidates = stage_as_parquet(
        unresolved.join(_filter_candidates(unresolved_sets, threshold_pct), "node")
    )
    block_pairs = (
        _assign_block_pairs(candidates)
        .join(shingle_sets, "node")
        .groupBy("neighbourhood", "low", "high")
    )
    edges = block_pairs.applyInArrow(_bridge_finder(threshold_pct), "a long, b long")
    return with_component(nodes, connected_components(edges), node="component")


def _link_to_hubs(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    pairs = stage_as_parquet(members.select("node", "hub").distinct())
    hubs = shingle_sets.select(
        F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles")
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
    joined = pairs.join(shingle_sets, "node").join(hubs, "hub")
    return joined.filter(
        (100 + threshold_pct) * overlap >= threshold_pct * total_size
    ).select("node", "hub")


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with their ``neighbourhood``.

    Near-duplicates share many buckets. Buckets with the same minimum component id are merged into
    one neighbourhood, keyed by that id, so each pair is compared once rather than once per band.
    """
    members = stage_as_parquet(members)
    component_ranges = members.groupBy("bucket").agg(
        F.min("component").alias("neighbourhood"), F.max("component").alias("last")
    )
    mixed_buckets = stage_as_parquet(component_ranges.filter("neighbourhood != last"))
    return (
        members.join(mixed_buckets, "bucket")
        .select("neighbourhood", "node", "component")
        .distinct()
    )


def _filter_candidates(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the nodes that share enough shingles with other components to have a match there.

    For a Jaccard threshold t, each of two similar sets shares at least a fraction t of its shingles
    with the other, and the smaller set at least 2t / (1 + t). A node that could be the smaller set
    is flagged as an ``anchor``.
    """
    size = F.size("shingles").cast("long").alias("size")
    exploded = shingle_sets.select(
        "node", "component", size, F.explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("spread")
    )
    shared_shingles = stage_as_parquet(shingle_flags.filter("spread").select("shingle"))
    shared_counts = (
        exploded.join(shared_shingles, "shingle", "semi")
        .groupBy("node", "size")
        .count()
    )
    is_anchor = F.expr(
        f"count * {100 + threshold_pct} >= size * {2 * threshold_pct}"
    ).alias("anchor")
    return shared_counts.filter(f"count * 100 >= size * {threshold_pct}").select(
        "node", "size", is_anchor
    )


def _assign_block_pairs(candidates: DataFrame) -> DataFrame:
    """Replicate each node once per block pair (``low``, ``high``) in which it is compared.

    Within a neighbourhood, nodes are hash-partitioned into blocks by kind. Core nodes are those
    whose component id equals the neighbourhood id. A pair is skipped if both blocks are core or
    neither contains anchors.
    """
    kind_keys = ["neighbourhood", "kind"]
    nodes = candidates.selectExpr(
        "*", "2 * int(component = neighbourhood) + int(anchor) AS kind"
    )
    n_blocks = F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("n_blocks")
    block_counts = stage_as_parquet(nodes.groupBy(kind_keys).agg(n_blocks))
    block_id = F.expr("4 * pmod(xxhash64(node), n_blocks) + kind")

    # List only the blocks each kind needs, so a very large core never generates core-core pairs.
    comparable_kind = F.explode(F.lit(_COMPARABLE_KINDS)[F.col("kind")]).alias("kind")
    block_ids = F.expr("sequence(kind, 4 * n_blocks - 1, 4)").alias("blocks")
    comparable_blocks = block_counts.select(
        "neighbourhood", comparable_kind, block_ids
    ).join(block_counts, kind_keys)
    joined = nodes.join(stage_as_parquet(comparable_blocks), kind_keys).withColumn(
        "block", block_id
    )
    pair_exprs = ("least(block, other) AS low", "greatest(block, other) AS high")
    exploded = joined.withColumn("other", F.explode("blocks"))
    return exploded.selectExpr(
        "neighbourhood", *pair_exprs, "block", "node", "component"
    )


def _bridge_finder(threshold_pct: int) -> Callable[[pa.Table], pa.Table]:
    def find_spanning_edges(block_pair: pa.Table) -> pa.Table:
        """Return a minimal set of component edges connecting all similar sets in a block pair."""
        shingles = block_pair["shingles"].combine_chunks()
        values, offsets = ragged.from_lists(shingles)
        unique_shingles, codes = np.unique(values, return_inverse=True)
        sizes = np.diff(offsets)
        block_ids = block_pair["block"].to_numpy()
        low_rows, high_rows = (
            np.flatnonzero(block_ids == block_pair[side][0].as_py())
            for side in ("low", "high")
        )
        high_codes, high_offsets = ragged.from_lists(
            ragged.to_lists(codes, offsets).take(high_rows)
        )

        components = block_pair["component"].to_numpy().copy()
        shingle_mask = np.zeros(len(unique_shingles), dtype=bool)
        edges = []
        for row in low_rows:
            in_other_component = components[high_rows] != components[row]
            if not in_other_component.any():
                continue
            row_codes = codes[offsets[row] : offsets[row + 1]]
            shingle_mask[row_codes] = True
            overlap = ragged.sum_rows(shingle_mask.take(high_codes), high_offsets)
            shingle_mask[row_codes] = False
            is_similar = (100 + threshold_pct) * overlap >= threshold_pct * (
                sizes[high_rows] + sizes[row]
            )
            matched_components = np.unique(
                components[high_rows[in_other_component & is_similar]]
            )
            edges += [(components[row], other) for other in matched_components]
            components[np.isin(components, matched_components)] = components[row]
        return pa.table(
            dict(zip("ab", np.array(edges, dtype=np.int64).reshape(-1, 2).T))
        )

    return find_spanning_edges
