"""Fitted tree ensembles: node table serialisation and vectorised batch scoring.

Nodes use binary heap numbering: a tree's root is 1, and node ``k`` routes a row to ``2k`` if the
split feature is at most the threshold, else to ``2k + 1``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arrays import (
    apply_array_udf,
    to_double_struct,
    apply_scalar_udf,
    take_unchecked,
    sigmoid,
)
from staywise.operators.importance import compute_forest_importance

LEAF = -1

# Nodes are sorted by tree and node number. ``feature`` is an index into the model's feature list.
NODE_DTYPE = np.dtype(
    [
        ("tree_no", np.int32),
        ("node_no", np.int32),
        ("feature", np.int32),
        ("threshold", np.float64),
        ("node_value", np.float64),
        ("node_weight", np.float64),
        ("impurity", np.float64),
    ]
)

# Every scoring task holds the whole model in memory; this many nodes take about 200 MB.
MAX_NODES = 5_000_000

# Splits recur across trees, so their masks are cached per batch, up to this many bytes.
_SPLIT_MASK_BYTES = 16 * 2**20

# Vectorised traversal: the number of trees per batch and the maximum supported tree depth.
_TREES_ABREAST, _DEPTH_ABREAST = 32, 6


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Base class for an ensemble of decision trees over an ordered list of features."""

    model_type: ClassVar[str]

    features: Sequence[str]
    nodes: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> Self:
        """Load the trees of this class's model type from a node table."""
        feature_pos = F.array_position(F.lit(["", *features]), F.col("feature"))
        model_df = table.filter(F.col("model_type") == cls.model_type).withColumn(
            "feature", feature_pos - 2
        )
        arrow_table = model_df.select(*NODE_DTYPE.names).limit(MAX_NODES + 1).toArrow()
        if not 0 < len(arrow_table) <= MAX_NODES:
            raise ValueError(
                f"a saved {cls.model_type} model must have 1 to {MAX_NODES:,} nodes"
            )

        arrow_table = arrow_table.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        nodes = np.empty(len(arrow_table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = arrow_table[name].to_numpy()
        if nodes["feature"].min() < LEAF:
            raise ValueError(
                f"the saved {cls.model_type} trees do not match the saved features"
            )
        return cls(tuple(features), nodes)

    @property
    def tree_numbers(self) -> list[int]:
        """The distinct tree numbers in ascending order."""
        return np.unique(self.nodes["tree_no"]).tolist()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. ``feature`` is the split feature's name, or empty for a leaf."""
        columns = {"model_type": pa.repeat(self.model_type, len(self.nodes))}
        columns |= {
            name: np.ascontiguousarray(self.nodes[name]) for name in NODE_DTYPE.names
        }
        columns["feature"] = pa.array(["", *self.features]).take(
            columns["feature"] - LEAF
        )
        return spark.createDataFrame(pa.table(columns))


class Forest(TreeEnsemble):
    """Random forest whose leaf values are retention rates."""

    model_type = "RF"

    def score(self, inputs: str | None = None) -> Column:
        """Predict the retention probability as the mean leaf value across trees."""
        return apply_scalar_udf(
            partial(_predict_mean_leaf_value, self.nodes),
            to_double_struct(self.features, inputs),
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Compute each feature's ``importance`` as its normalised mean decrease in impurity."""
        return compute_forest_importance(self.to_table(spark), self.features)


class BoostedTrees(TreeEnsemble):
    """Gradient-boosted trees whose leaf values are additive terms in the log-odds of retention."""

    model_type = "XGB"

    def score(self, inputs: str | None = None) -> Column:
        """Predict the retention probability using all trees."""
        return apply_scalar_udf(
            partial(_predict_probability, self.nodes),
            to_double_struct(self.features, inputs),
        )

    def running_margins(self, inputs: str | None = None) -> Column:
        """Return an array of cumulative log-odds after each tree, for rows without missing inputs."""
        return apply_array_udf(
            partial(_predict_staged_margins, self.nodes),
            to_double_struct(self.features, inputs),
        )


def iter_tree_slices(nodes: np.ndarray) -> Iterator[slice]:
    """Yield each tree's slice of the node array."""
    root_indices = np.flatnonzero(nodes["node_no"] == 1).tolist()
    return (slice(*bounds) for bounds in pairwise([*root_indices, len(nodes)]))


def find_leaf_indices(tree: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in ``tree``, or a scalar if the tree is a single leaf."""
    ((_, leaf_indices),) = leaves_by_tree(tree, inputs)
    return leaf_indices


def leaves_by_tree(
    nodes: np.ndarray, inputs: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tree's slice of ``nodes`` and its leaf indices (see :func:`find_leaf_indices`).

    Evaluates each tree bottom-up, selecting between the two subtrees' results for all rows at once.
    On shallow trees these few byte-wide operations are much faster than per-row traversal.
    """

    @lru_cache(_SPLIT_MASK_BYTES // max(1, inputs.shape[1]))
    def compute_split_mask(feature: int, threshold: float) -> np.ndarray:
        return (inputs[feature] > threshold).view(np.uint8)

    for tree_slice in iter_tree_slices(nodes):
        tree, subtree_leaves = nodes[tree_slice], {}
        index_type = np.min_scalar_type(len(tree)).type
        thresholds = tree["threshold"].astype(inputs.dtype).tolist()
        node_numbers = tree["node_no"].tolist()
        features = tree["feature"].tolist()
        for i in reversed(range(len(tree))):
            if features[i] == LEAF:
                subtree_leaves[node_numbers[i]] = index_type(i)
            else:
                left = subtree_leaves.pop(2 * node_numbers[i])
                right = subtree_leaves.pop(2 * node_numbers[i] + 1)
                right ^= left
                right *= compute_split_mask(features[i], thresholds[i])
                right ^= left
                subtree_leaves[node_numbers[i]] = right
        yield tree_slice, subtree_leaves[1]


def iter_leaf_assignments(
    nodes: np.ndarray, inputs: np.ndarray
) -> Iterator[tuple[slice | np.ndarray, np.ndarray]]:
    """Yield, per tree, an indexer into ``nodes`` and each row's leaf index within that selection."""
    depth = int(nodes["node_no"].max(initial=1)).bit_length() - 1
    if 0 < depth <= _DEPTH_ABREAST and np.sum(nodes["node_no"] == 1) >= _TREES_ABREAST:
        return _traverse_trees_vectorized(nodes, depth, inputs)
    return leaves_by_tree(nodes, inputs)


def accumulate_leaf_values(
    totals: np.ndarray,
    nodes: np.ndarray,
    inputs: np.ndarray,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Add each tree's leaf values to ``totals`` in place, for all rows or only those in ``rows``.

    Values are added in tree order, so identical rows get identical floating-point sums.
    """
    node_values = nodes["node_value"].astype(totals.dtype)
    for node_indices, leaf_indices in iter_leaf_assignments(nodes, inputs):
        if len(tree_values := node_values[node_indices]) == 1:
            totals += tree_values[0]
        else:
            totals += take_unchecked(
                tree_values,
                leaf_indices if rows is None else take_unchecked(leaf_indices, rows),
            )
    return totals


def _traverse_trees_vectorized(
    nodes: np.ndarray, depth: int, inputs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse trees in batches, using packed bitmasks with one bit per row and split.

    At each level, a row's previous branch decisions select which split applies next. Together, the
    decisions form the binary digits of its leaf index.
    """
    n_rows = inputs.shape[1]

    @lru_cache(8 * _SPLIT_MASK_BYTES // max(1024, n_rows))
    def pack_split_mask(feature: int, threshold: float) -> bytes:
        return np.packbits(inputs[feature] > threshold).tobytes()

    heaps = _build_padded_heaps(nodes, depth)
    for heap_batch in np.split(
        heaps, range(_TREES_ABREAST, len(heaps), _TREES_ABREAST)
    ):
        splits = nodes.take(heap_batch[:, 1 : 2**depth].T.ravel())
        thresholds = splits["threshold"].astype(inputs.dtype).tolist()
        packed = b"".join(map(pack_split_mask, splits["feature"].tolist(), thresholds))
        split_masks = np.frombuffer(packed, dtype=np.uint8).reshape(2**depth - 1, -1)
        decisions = []
        leaf_indices = np.zeros(8 * split_masks.shape[1], dtype=np.uint8)
        for level in range(depth):
            masks = split_masks[2**level - 1 : 2 ** (level + 1) - 1]
            for decision in decisions:
                left = masks[: len(masks) // 2]
                right = masks[len(masks) // 2 :]
                masks = left ^ ((left ^ right) & decision)
            decisions.append(masks)
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(masks)
        yield from zip(
            heap_batch[:, 2**depth :],
            leaf_indices.reshape(len(heap_batch), -1)[:, :n_rows],
        )


def _build_padded_heaps(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Map (tree, node number) to an index in ``nodes``, repeating leaves in their descendant slots."""
    tree_indices = np.cumsum(nodes["node_no"] == 1) - 1
    is_leaf = nodes["feature"] == LEAF
    heaps = np.full((tree_indices[-1] + 1, 2 ** (depth + 1)), -1)
    heaps[tree_indices, nodes["node_no"]] = np.arange(len(nodes))
    for node_no in range(2, heaps.shape[1]):
        parents = heaps[:, node_no // 2]
        heaps[:, node_no] = np.where(is_leaf[parents], parents, heaps[:, node_no])
    if (heaps[:, 1:] < 0).any():
        raise ValueError("a node that tests a feature must have two children")
    return heaps


def _predict_mean_leaf_value(nodes: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return accumulate_leaf_values(np.zeros(inputs.shape[1]), nodes, inputs) / np.sum(
        nodes["node_no"] == 1
    )


def _predict_probability(nodes: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return sigmoid(accumulate_leaf_values(np.zeros(inputs.shape[1]), nodes, inputs))


def _predict_staged_margins(nodes: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    margins = np.zeros(inputs.shape[1])
    return np.array(
        [
            accumulate_leaf_values(margins, nodes[tree_slice], inputs).copy()
            for tree_slice in iter_tree_slices(nodes)
        ]
    )
