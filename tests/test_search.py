"""Tests that grid search with shared scans matches fitting each candidate and fold separately."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.models import boosting, families, growing, held_out, search
from staywise.models.training import TrainingSet
from staywise.settings import PARAM_GRIDS, WIDE_BOOSTING_GRID, Settings
from tests import planted
from tests.support import pairwise_gini


def compute_reference_metric(scoring, scores, labels):
    predicted = np.greater(scores, 0.5)
    is_positive = np.equal(labels, 1)
    precision = is_positive[predicted].sum() / max(predicted.sum(), 1)
    recall = predicted[is_positive].mean()
    if scoring in ("precision", "recall"):
        return precision if scoring == "precision" else recall
    if scoring == "f1":
        return 2 / (1 / precision + 1 / recall)
    if scoring == "balanced_accuracy":
        return (recall + 1 - predicted[~is_positive].mean()) / 2
    if scoring == "average_precision":
        return np.mean(
            [
                is_positive[scores >= threshold].mean()
                for threshold in scores[is_positive]
            ]
        )
    if scoring == "accuracy":
        return np.mean((scores > 0.5) == labels)
    if scoring == "neg_log_loss":
        return np.log(np.where(labels, scores, 1 - scores)).mean()
    if scoring == "rounded_roc_auc":
        scores = scores.round(4)
    return (pairwise_gini(scores, labels) + 1) / 2


@pytest.mark.parametrize("scoring", search.SCORINGS)
def test_logistic_fold_scores_match_reference_solver(training, rows, store, scoring):
    grid = {"C": [0.01, 5], "class_weight": [None, "balanced"]}
    result = search.cross_validate(training, "Logistic", grid, scoring, n_folds=3)
    for params, scores in zip(result.candidates, result.fold_scores, strict=True):
        for fold, score in enumerate(scores):
            is_holdout = rows.fold == fold
            train_labels = rows.label[rows.fold != fold]
            loss_weights = params["C"] * (
                planted.balanced_class_weights(train_labels)
                if params["class_weight"]
                else 1.0
            )
            coefficients = planted.fit_reference_logistic(
                rows.inputs[~is_holdout], train_labels, loss_weights
            )
            predicted = planted.probabilities(rows.inputs[is_holdout], coefficients)
            assert score == pytest.approx(
                compute_reference_metric(scoring, predicted, rows.label[is_holdout]),
                abs=1e-4,
            )
    result.save(store)
    assert search.Search.load(store) == result


def test_fold_scores_are_independent_of_range_and_block_sizes(training, monkeypatch):
    def compute_fold_scores():
        grid = {"max_depth": [1, 4], "n_estimators": [1, 9]}
        results = search.cross_validate_multi_metric(
            training, "RF", grid, search.SCORINGS, n_folds=3
        )
        return [result.fold_scores for result in results]

    expected = compute_fold_scores()
    monkeypatch.setattr(held_out, "SCORES_PER_RANGE", 70)
    monkeypatch.setattr(held_out, "SCORES_PER_BLOCK", 100)
    np.testing.assert_allclose(compute_fold_scores(), expected, rtol=1e-12)


@pytest.mark.parametrize(
    ("model_type", "grid"),
    [
        ("RF", {"max_depth": [2, 3], "max_features": [1, 3], "n_estimators": [3, 70]}),
        ("XGB", {"gamma": [2, 1e9], "max_depth": [1, 3], "n_estimators": [3]}),
    ],
)
def test_tree_fold_scores_match_separate_fits(
    spark, training, monkeypatch, model_type, grid
):
    binning = growing.Binning.fit(training)
    monkeypatch.setattr(growing.Binning, "fit", lambda *_: binning)
    monkeypatch.setattr(
        boosting, "_MEMO_BYTES_PER_CORE", 30 * training.size() // training.cores
    )
    result = search.cross_validate(training, model_type, grid, n_folds=3)

    train_folds = TrainingSet.of(
        planted.make_encoded_df(spark).filter("fold != 1"), planted.FEATURES
    )
    for params, scores in zip(result.candidates, result.fold_scores, strict=True):
        model = families.fit_model(train_folds, model_type, params)
        holdout_rows = (
            training.rows.filter("fold = 1").select(model.score(), "churn").collect()
        )
        assert scores[1] == pytest.approx(
            compute_reference_metric("roc_auc", *zip(*holdout_rows)), abs=1e-12
        )


def test_best_params_selects_first_candidate_on_tie():
    candidates = search.expand_grid({"seed": [0, 1, 2]})
    result = search.Search(
        "RF", "roc_auc", 9, candidates, fold_scores=[[0.5], [0.8], [0.8]]
    )
    assert result.best_params == {"seed": 1}


def test_rejects_single_class_fold(spark):
    df = planted.make_encoded_df(spark, 90).filter(
        (F.col("fold") != 2) | (F.col("churn") == 1)
    )
    with pytest.raises(ValueError, match="of fold 2 must hold both classes"):
        search.cross_validate(
            TrainingSet.of(df, planted.FEATURES), "Logistic", {}, n_folds=3
        )


def test_default_grids_vary_last_parameter_fastest():
    grids = [
        PARAM_GRIDS["Logistic"],
        PARAM_GRIDS["RF"],
        PARAM_GRIDS["XGB"],
        WIDE_BOOSTING_GRID,
    ]
    assert [len(search.expand_grid(grid)) for grid in grids] == [108, 27, 1, 48]
    expected_params = {"max_depth": 2, "max_features": 6, "n_estimators": 3000}
    assert search.expand_grid(PARAM_GRIDS["RF"])[5] == expected_params


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        ({"model_types": ["Perceptron"]}, "unknown model type"),
        ({"grids": {"RF": {"depth": [2]}}}, "no setting depth"),
        ({"grids": {"RF": {"max_depth": []}}}, "no candidate"),
        ({"model_types": ["SVM"], "scoring": "accuracy"}, "can be scored by roc_auc"),
        ({"n_folds": 1}, "at least two folds"),
        ({"test_share": 2}, "test_share must lie between 0 and 1"),
        ({"version": "../v1"}, "cannot be part of a folder's name"),
        ({"scoring": "luck"}, "not by 'luck'"),
        (
            {"grids": {"Logistic": {"penalty": ["l2", "l1"]}}},
            "penalty must be 'l2', not 'l1'",
        ),
        (
            {"grids": {"RF": {"max_depth": [20]}}},
            "max_depth must be a whole number from 1 to 12",
        ),
        ({"grids": {"XGB": {"gamma": [None]}}}, "gamma must be 0 or more, not None"),
        ({"screening_forest": {"max_depth": None}}, "max_depth must be a whole number"),
        (
            {"screening_forest": {"max_depth": 12, "n_estimators": 3_000}},
            "24,573,000 nodes",
        ),
    ],
)
def test_rejects_invalid_settings_on_construction(fields, message):
    with pytest.raises(ValueError, match=message):
        Settings(**fields)
