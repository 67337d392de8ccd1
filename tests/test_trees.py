"""Tests for random forests and boosted trees, checking each node against the rows that reach it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.models import blocks, boosting, families, forest, growing
from staywise.models.training import TrainingSet
from staywise.models.trees import LEAF, iter_tree_slices
from tests import planted
from tests.support import assert_same_rows

SMALL_MODEL_PARAMS = {
    "RF": {"n_estimators": 12},
    "XGB": {"n_estimators": 3, "gamma": 2},
    "Logistic": {},
}


def iter_nodes_with_masks(tree, inputs):
    """Yield each node of a tree with a boolean mask of the rows that reach it."""
    node_masks = {1: np.ones(len(inputs), dtype=bool)}
    for node in tree:
        node_mask = node_masks[node["node_no"]]
        yield node, node_mask
        goes_left = inputs[:, node["feature"]] <= node["threshold"]
        node_masks[2 * node["node_no"]] = node_mask & goes_left
        node_masks[2 * node["node_no"] + 1] = node_mask & ~goes_left


def assert_best_split(node, node_mask, inputs, cuts, gain, max_depth):
    """Assert that a node uses the split with the highest positive ``gain``.

    It must be a leaf if there is no such split or it is at ``max_depth``.
    """

    def gain_at(feature, cut):
        goes_left = inputs[:, feature] <= cut
        return gain(node_mask & goes_left, node_mask & ~goes_left)

    best_gain = max(
        gain_at(feature, cut) for feature, edges in enumerate(cuts) for cut in edges
    )
    if node["feature"] == LEAF:
        assert node["node_no"] >= 2**max_depth or best_gain < 1e-3
    else:
        assert node["node_no"] < 2**max_depth
        assert (
            0
            < gain_at(node["feature"], node["threshold"])
            == pytest.approx(best_gain, abs=1e-3)
        )


def collect_scores(model, training):
    return [score for (score,) in training.rows.select(model.score()).collect()]


def test_forest_nodes_match_bootstrap_stats_and_use_best_split(training, rows):
    settings = forest.ForestSettings(
        n_estimators=5, max_features=5, min_samples_split=90, seed=4
    )
    model = forest.fit(training, settings)
    cuts = growing.Binning.fit(training).cuts
    leaf_sum = np.zeros(len(rows.label))
    for tree_no, tree_slice in enumerate(iter_tree_slices(model.nodes), start=1):
        counts = forest.bootstrap_counts(rows.token, settings.seed, tree_no)
        weights = counts * planted.balanced_class_weights(rows.label)

        def node_stats(mask):
            churn_rate = np.average(rows.label[mask], weights=weights[mask])
            return (
                churn_rate,
                weights[mask].sum(),
                1 - churn_rate**2 - (1 - churn_rate) ** 2,
            )

        def gain(left, right):
            sizes = counts[left].sum(), counts[right].sum()
            if (
                min(sizes) < settings.min_samples_leaf
                or sum(sizes) < settings.min_samples_split
            ):
                return 0
            parent, *children = (
                np.prod(node_stats(mask)[1:]) for mask in (left | right, left, right)
            )
            return parent - sum(children)

        for node, node_mask in iter_nodes_with_masks(
            model.nodes[tree_slice], rows.inputs
        ):
            actual_stats = node["node_value"], node["node_weight"], node["impurity"]
            assert actual_stats == pytest.approx(node_stats(node_mask))
            assert_best_split(
                node, node_mask, rows.inputs, cuts, gain, settings.max_depth
            )
            leaf_sum += node_mask * (node["feature"] == LEAF) * node["node_value"]
    np.testing.assert_allclose(
        collect_scores(model, training), leaf_sum / settings.n_estimators
    )


def test_boosted_nodes_optimize_regularized_second_order_objective(
    training, rows, monkeypatch
):
    monkeypatch.setattr(boosting, "_SCANS_PER_MEMO", 4)
    settings = boosting.BoostingSettings(n_estimators=8, max_depth=3, gamma=4)
    model = boosting.fit(training, settings)
    cuts = growing.Binning.fit(training).cuts
    margins = np.zeros(len(rows.label))
    assert model.tree_numbers == list(range(1, 9))
    for tree_no, tree_slice in enumerate(iter_tree_slices(model.nodes), start=1):
        sampled = growing.row_draws(rows.token, growing.random_bits(0, tree_no)) < 2**15
        probs = 1 / (1 + np.exp(-margins))
        grad, hess = sampled * (probs - rows.label), sampled * probs * (1 - probs)

        def threshold_l1(mask):
            return np.sign(grad[mask].sum()) * max(abs(grad[mask].sum()) - 3, 0)

        def gain(left, right):
            if min(hess[left].sum(), hess[right].sum()) < 1:
                return 0
            masks = left | right, left, right
            parent, *children = (
                threshold_l1(mask) ** 2 / (hess[mask].sum() + 3) for mask in masks
            )
            return sum(children) - parent - settings.gamma

        for node, node_mask in iter_nodes_with_masks(
            model.nodes[tree_slice], rows.inputs
        ):
            expected_value = (
                -0.3 * threshold_l1(node_mask) / (hess[node_mask].sum() + 3)
            )
            assert node["node_value"] == pytest.approx(expected_value, abs=1e-5)
            assert_best_split(
                node, node_mask, rows.inputs, cuts, gain, settings.max_depth
            )
            margins += node_mask * (node["feature"] == LEAF) * node["node_value"]
    np.testing.assert_allclose(
        collect_scores(model, training), 1 / (1 + np.exp(-margins))
    )


def test_forest_grid_fit_matches_individual_fits(training, rows):
    grid = [
        forest.ForestSettings(n_estimators=150, max_depth=1, seed=1),
        forest.ForestSettings(
            n_estimators=2, max_depth=9, min_samples_leaf=1, class_weight=None
        ),
        forest.ForestSettings(n_estimators=5, min_samples_split=10**6),
        forest.ForestSettings(n_estimators=5, max_bins=256),
    ]
    (grid_models,) = forest.fit_grid(training, grid, [training.folds])
    scores = grid_models.predict(rows.inputs.T)
    for settings, output in zip(grid, grid_models.outputs, strict=True):
        expected_scores = collect_scores(forest.fit(training, settings), training)
        np.testing.assert_array_equal(scores[output], expected_scores)


@pytest.mark.parametrize("model_type", ["RF", "XGB"])
@pytest.mark.parametrize("n_leavers", [200, 40])
def test_separates_small_segment_in_feature_tail(spark, model_type, n_leavers):
    columns = (
        "id AS customerid",
        f"int(id < {20_000 - n_leavers}) AS churn",
        "exp(id / 1e3) AS use",
    )
    training = TrainingSet.of(spark.range(20_000).selectExpr(*columns), ["use"])
    model = families.fit_model(training, model_type, SMALL_MODEL_PARAMS[model_type])
    assert (
        training.rows.filter(
            (model.score() > 0.5).cast("int") != F.col("churn")
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_bins", [2, 256])
def test_binning_respects_max_bins(training, max_bins):
    assert 0.75 * max_bins <= growing.Binning.fit(training, max_bins).n_bins <= max_bins


def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees():
    tokens = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    counts = np.array(
        [forest.bootstrap_counts(tokens, 0, tree_no) for tree_no in range(1, 21)]
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(counts), np.eye(20), atol=0.03)


def test_importances_sum_to_one_and_rank_informative_features_first(spark, training):
    model = forest.fit(training, forest.ForestSettings(n_estimators=100))
    actual = dict(model.importance(spark).collect())
    assert sum(actual.values()) == pytest.approx(1)
    assert actual["strong"] > actual["code"] > actual["noise"] > actual["constant"] == 0


@pytest.mark.parametrize("model_type", SMALL_MODEL_PARAMS)
def test_fit_is_independent_of_partitioning(spark, training, monkeypatch, model_type):
    baseline = families.fit_model(training, model_type, SMALL_MODEL_PARAMS[model_type])
    for name, limit in {
        "BLOCK_ROWS": 70,
        "FAN_IN": 3,
        "FETCH_BYTES": 0,
        "BATCH_BYTES": 1,
    }.items():
        monkeypatch.setattr(blocks, name, limit)
    repartitioned = TrainingSet.of(
        planted.make_encoded_df(spark).repartition(5), planted.FEATURES
    )
    refitted = families.fit_model(
        repartitioned, model_type, SMALL_MODEL_PARAMS[model_type]
    )
    assert_same_rows(refitted.to_table(spark), baseline.to_table(spark))


def test_boosting_is_unaffected_by_cache_eviction(spark, training, monkeypatch):
    baseline = families.fit_model(training, "XGB", SMALL_MODEL_PARAMS["XGB"])

    def clear_cache_and_reduce(*args, original=blocks.CachedBlocks.reduce):
        spark.catalog.clearCache()
        return original(*args)

    monkeypatch.setattr(boosting, "_SCANS_PER_MEMO", 2)
    monkeypatch.setattr(blocks.CachedBlocks, "reduce", clear_cache_and_reduce)
    refitted = families.fit_model(training, "XGB", SMALL_MODEL_PARAMS["XGB"])
    assert np.array_equal(refitted.nodes, baseline.nodes)


@pytest.mark.parametrize("model_type", SMALL_MODEL_PARAMS)
def test_save_load_round_trip_preserves_scores(spark, training, store, model_type):
    model = families.fit_model(training, model_type, SMALL_MODEL_PARAMS[model_type])
    families.save_model(store, model_type, model)
    loaded = families.load_model(store, model_type)
    scored = (
        planted.make_encoded_df(spark)
        .select("flag", model.score(), loaded.score())
        .collect()
    )
    for flag, original_score, loaded_score in scored:
        assert original_score == loaded_score
        assert original_score is None if flag is None else 0 <= original_score <= 1
