"""Tests for histogram subtraction: deriving the larger sibling from its parent changes no tree."""

import numpy as np
import pytest

from staywise.models import blocks, forest
from staywise.models.training import TrainingSet


@pytest.fixture
def scans(monkeypatch):
    """Record the frontiers whose histograms are computed in each scan of the data."""
    frontiers_by_scan = []

    def spy_reduce(cached_blocks, jobs, *args, reduce=blocks.CachedBlocks.reduce):
        frontiers_by_scan.append(
            [frontier for frontiers in jobs.values() for frontier in frontiers]
        )
        return reduce(cached_blocks, jobs, *args)

    monkeypatch.setattr(blocks.CachedBlocks, "reduce", spy_reduce)
    return frontiers_by_scan


def test_non_root_levels_count_at_most_half_the_rows_of_a_large_table(spark, scans):
    feature_exprs = (f"pmod(hash(id, {i}), 100) AS x{i}" for i in range(3))
    df = spark.range(120_000).selectExpr("id AS customerid", *feature_exprs)
    df = df.selectExpr("*", "int(x0 + x1 + x2 > 100) AS churn")
    training = TrainingSet.of(df, ["x0", "x1", "x2"])

    forest.fit(training, forest.ForestSettings(6, 3, max_features=2, class_weight=None))
    nodes_by_scan = [
        np.concatenate([frontier.nodes for frontier in frontiers])
        for frontiers in scans
    ]
    assert [len(nodes) for nodes in nodes_by_scan] == [6, 6, 12]
    assert all(nodes["node_weight"].sum() < 6 * 60_000 for nodes in nodes_by_scan[1:])


@pytest.mark.parametrize(
    "settings",
    [
        forest.ForestSettings(40),
        forest.ForestSettings(
            40, max_features=1, min_samples_split=200, class_weight=None
        ),
        forest.ForestSettings(3, max_depth=9, min_samples_split=2, min_samples_leaf=1),
        forest.ForestSettings(3, min_samples_split=10**6),
    ],
)
def test_histogram_subtraction_gives_same_trees_as_direct_counting(
    training, monkeypatch, settings
):
    expected = forest.fit(training, settings)
    monkeypatch.setattr(forest, "_INHERITING_ROWS", 0)
    np.testing.assert_array_equal(forest.fit(training, settings).nodes, expected.nodes)


@pytest.mark.parametrize("fetch_bytes", [0, blocks.FETCH_BYTES])
def test_parent_histogram_is_applied_once_regardless_of_shard_count(
    training, monkeypatch, fetch_bytes
):
    expected = forest.fit(training, forest.ForestSettings(12))
    monkeypatch.setattr(forest, "_INHERITING_ROWS", 0)
    for name, limit in {
        "BLOCK_ROWS": 70,
        "FAN_IN": 3,
        "FETCH_BYTES": fetch_bytes,
    }.items():
        monkeypatch.setattr(blocks, name, limit)
    actual = forest.fit(training, forest.ForestSettings(12))
    np.testing.assert_array_equal(actual.nodes, expected.nodes)


@pytest.mark.parametrize(("limit", "inherits"), [(100_000, False), (1_000_000, True)])
def test_grid_search_reuses_parent_histograms_only_within_size_limit(
    training, rows, scans, monkeypatch, limit, inherits
):
    grid = [forest.ForestSettings(60, 3, 2), forest.ForestSettings(50, 2, 4)]
    grid.append(forest.ForestSettings(1, 3, seed=1))
    expected_fits = forest.fit_grid(training, grid, [(0, 1), (0, 2)])
    monkeypatch.setattr(forest, "_INHERITING_ROWS", 0)
    monkeypatch.setattr(forest, "_INHERITED_BYTES", limit)
    actual_fits = forest.fit_grid(training, grid, [(0, 1), (0, 2)])

    max_inherited_size = max(
        sum(len(frontier.inherited) for frontier in frontiers) for frontiers in scans
    )
    assert max_inherited_size <= limit and bool(max_inherited_size) == inherits
    for expected, actual in zip(expected_fits, actual_fits, strict=True):
        np.testing.assert_array_equal(
            expected.predict(rows.inputs.T), actual.predict(rows.inputs.T)
        )
