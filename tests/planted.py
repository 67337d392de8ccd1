"""Synthetic encoded training data with a known signal, for testing the model families."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staywise.models.training import ROW_HASH, TrainingSet

FEATURES = ("strong", "code", "flag", "noise", "constant")


class TrainingArrays(NamedTuple):
    """A training set as NumPy arrays. ``inputs`` has shape (n_rows, n_features)."""

    inputs: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    token: np.ndarray


def make_encoded_df(spark: SparkSession, size: int = 1_500) -> DataFrame:
    """Generate encoded rows in three folds, including some null features and one outlier."""
    rng = np.random.default_rng(3)
    strong, noise = rng.normal(size=(2, size))
    code = rng.choice([0.6, 0.7, 0.7, 0.9], size)
    flag = rng.choice([-1.0, 1.0], size)
    log_odds = 1 + 1.2 * strong + 8 * (code - 0.7) + 0.5 * flag
    noise[0] = 40.0
    columns = {
        "customerid": [f"K{i}" for i in range(size)],
        "fold": np.arange(size, dtype=np.int32) % 3,
        "churn": (rng.logistic(size=size) < log_odds).astype(np.int32),
        "strong": strong,
        "code": code,
        "flag": pa.array(flag, mask=np.arange(size) % 100 == 99),
        "noise": noise,
        "constant": np.zeros(size),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_training_set(training: TrainingSet) -> TrainingArrays:
    """Collect a training set to the driver as NumPy arrays."""
    pdf = training.rows.toArrow().to_pandas()
    return TrainingArrays(
        pdf[list(training.features)].to_numpy(),
        pdf["churn"].to_numpy(),
        pdf["fold"].to_numpy(),
        pdf[ROW_HASH].to_numpy().astype(np.uint64),
    )


def fit_reference_logistic(
    inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression by IRLS and return the coefficients, intercept last."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([1.0] * inputs.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(40):
        probs = probabilities(inputs, coefs)
        hessian = design.T * (sample_weights * probs * (1 - probs)) @ design
        rhs = hessian @ coefs + design.T @ (sample_weights * (labels - probs))
        coefs = np.linalg.solve(hessian + penalty, rhs)
    return coefs


def probabilities(inputs: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    """Return retention probabilities given logistic coefficients with the intercept last."""
    return (1 + np.tanh((inputs @ coefs[:-1] + coefs[-1]) / 2)) / 2


def balanced_class_weights(labels: np.ndarray) -> np.ndarray:
    """Return the balanced class weight for each row."""
    return (len(labels) / (2 * np.bincount(labels)))[labels]


def hinge_lower_bound(inputs: np.ndarray, labels: np.ndarray) -> float:
    """Return a lower bound on the linear SVM objective with C = 1.

    Any feasible dual solution gives a bound. Sequential minimal optimisation (SMO) tightens it.
    """
    sign = 2.0 * labels - 1
    lower = np.minimum(sign, 0)
    upper = np.maximum(sign, 0)
    dual = np.zeros(len(sign))
    weights = np.zeros(inputs.shape[1])
    for _ in range(50_000):
        gradient = sign - inputs @ weights
        i = np.where(dual < upper, gradient, -np.inf).argmax()
        j = np.where(dual > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-2:
            break
        diff = inputs[i] - inputs[j]
        unclipped_step = (gradient[i] - gradient[j]) / max(diff @ diff, 1e-12)
        step = min(unclipped_step, upper[i] - dual[i], dual[j] - lower[j])
        dual[[i, j]] += [step, -step]
        weights += step * diff
    return sign @ dual - weights @ weights / 2
