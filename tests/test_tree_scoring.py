"""Vectorized scoring of large ensembles must match traversing each tree individually."""

import numpy as np
import pytest

from staywise.models import trees
from staywise.models.trees import LEAF, NODE_DTYPE


def make_random_trees(n_trees, max_depth):
    """Build randomly shaped trees over three features; some consist of a single leaf."""
    rng, nodes = np.random.default_rng(0), []
    for tree_no in range(n_trees):
        queue = [1]
        while queue:
            node_no = queue.pop(0)
            is_split = node_no < 2 ** max_depth and rng.random() < 0.8
            feature = rng.integers(3) if is_split else LEAF
            nodes.append(
                (tree_no, node_no, feature, rng.integers(5), rng.random(), 0, 0)
            )
            queue += [2 * node_no, 2 * node_no + 1] if is_split else []
    return np.array(nodes, dtype=NODE_DTYPE)


def sum_leaf_values(nodes, row):
    total = 0.0
    for tree_slice in trees.iter_tree_slices(nodes):
        tree = {node["node_no"]: node for node in nodes[tree_slice]}
        node_no = 1
        while (node := tree[node_no])["feature"] != LEAF:
            node_no = 2 * node_no + (row[node["feature"]] > node["threshold"])
        total += node["node_value"]
    return total


@pytest.mark.parametrize(
    ("depth", "n_rows"), [(1, 8), (4, 0), (4, 1), (4, 29), (6, 29)]
)
def test_vectorized_scoring_matches_per_tree_traversal(monkeypatch, depth, n_rows):
    monkeypatch.setattr(
        trees, "leaves_by_tree", lambda *_: pytest.fail("applied one by one")
    )
    nodes = make_random_trees(70, depth)
    inputs = np.random.default_rng(1).choice([*range(6), np.nan], size=(3, n_rows))
    totals = trees.accumulate_leaf_values(np.zeros(n_rows), nodes, inputs)
    assert totals.tolist() == [sum_leaf_values(nodes, row) for row in inputs.T]


def test_deep_ensemble_scoring_matches_per_tree_traversal():
    nodes = make_random_trees(40, 9)
    inputs = np.random.default_rng(1).uniform(0, 5, size=(3, 5))
    totals = trees.accumulate_leaf_values(np.zeros(5), nodes, inputs)
    assert totals.tolist() == [sum_leaf_values(nodes, row) for row in inputs.T]


def test_large_ensemble_with_missing_child_node_raises():
    nodes = make_random_trees(40, 2)
    with pytest.raises(ValueError, match="two children"):
        trees.accumulate_leaf_values(
            np.zeros(1), nodes[nodes["node_no"] != 5], np.zeros((3, 1))
        )
