"""Tests that logistic regression and support vector machines minimise their objective functions."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from staywise.models import families, kernel, logistic, search, svm
from staywise.models.training import TrainingSet
from tests import planted


@pytest.mark.parametrize(("c", "class_weight"), [(0.1, None), (50, "balanced")])
def test_logistic_coefficients_match_reference_solver(training, rows, c, class_weight):
    model = logistic.fit(
        training, logistic.LogisticSettings(C=c, class_weight=class_weight)
    )
    weights = planted.balanced_class_weights(rows.label) if class_weight else 1.0
    expected = planted.fit_reference_logistic(rows.inputs, rows.label, c * weights)
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], expected, atol=1e-4
    )


def test_logistic_coefficients_match_mllib(training):
    assembler = VectorAssembler(inputCols=planted.FEATURES, outputCol="features")
    mllib_model = LogisticRegression(
        labelCol="churn", regParam=1 / training.size(), standardization=False, tol=1e-10
    ).fit(assembler.transform(training.rows))
    model = logistic.fit(training, logistic.LogisticSettings())
    np.testing.assert_allclose(model.coefficients, mllib_model.coefficients, atol=1e-4)


def test_logistic_fit_terminates_on_separable_data_and_at_max_iter(spark):
    df = planted.make_encoded_df(spark, 200).withColumn(
        "churn", F.expr("int(strong > 0)")
    )
    separable = TrainingSet.of(df, planted.FEATURES)
    one_step_model, full_model = (
        logistic.fit(separable, logistic.LogisticSettings(C=1e4, max_iter=max_iter))
        for max_iter in (1, 99)
    )
    assert (
        full_model.objective(separable.rows, 1e4)
        < one_step_model.objective(separable.rows, 1e4) / 10
    )


def test_linear_svm_objective_is_within_one_percent_of_minimum(training, rows):
    model = svm.fit(training, svm.SvmSettings())
    lower_bound = planted.hinge_lower_bound(rows.inputs, rows.label)
    assert lower_bound <= model.objective(training.rows, 1.0) <= 1.01 * lower_bound


def test_fourier_features_approximate_rbf_kernel():
    rng = np.random.default_rng(0)
    points, gamma = rng.normal(size=(3, 20)), 0.3
    features = kernel.fourier_features(
        rng.normal(size=(20_000, 3)) * np.sqrt(2 * gamma), points
    )
    squared_distances = ((points[:, :, None] - points[:, None, :]) ** 2).sum(axis=0)
    np.testing.assert_allclose(
        features.T @ features, np.exp(-gamma * squared_distances), atol=0.03
    )


def test_kernel_svm_learns_circular_boundary_that_linear_svm_cannot(spark):
    inside_circle = F.expr("int(strong * strong + noise * noise < 1.4)")
    df = planted.make_encoded_df(spark, 900).withColumn("churn", inside_circle)
    training = TrainingSet.of(df, ["strong", "noise"])
    (kernel_score,) = search.cross_validate(
        training, "KernelSVM", {}, n_folds=3
    ).mean_scores
    linear_scores = search.cross_validate(
        training, "SVM", {"C": [0.1, 10]}, n_folds=3
    ).mean_scores
    assert kernel_score > 0.975 and max(linear_scores) < 0.6


def test_kernel_svm_scores_are_identical_after_save_and_load(training, store):
    model = kernel.fit(training, kernel.KernelSettings(n_frequencies=4, max_iter=3))
    families.save_model(store, "KernelSVM", model)
    loaded = families.load_model(store, "KernelSVM")
    original_scores, loaded_scores = zip(
        *training.rows.select(model.score(), loaded.score()).collect()
    )
    assert original_scores == loaded_scores and len(set(original_scores)) > 1


@pytest.mark.parametrize("model_type", ["Logistic", "RF", "XGB", "SVM", "KernelSVM"])
def test_all_model_families_reject_single_class_data(spark, model_type):
    single_class = TrainingSet.of(
        planted.make_encoded_df(spark, 50).filter("churn = 1"), planted.FEATURES
    )
    with pytest.raises(ValueError, match="must hold both classes"):
        families.fit_model(single_class, model_type, {})
