"""Support vector machines with the RBF kernel ``exp(-gamma * distance**2)``.

An exact fit would compare all pairs of customers. Instead, each row is mapped to random Fourier
features, whose inner products approximate the kernel (Rahimi and Recht, NIPS 2007), and a linear
SVM is fitted to those features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arrays import to_double_struct, apply_scalar_udf
from staywise.models.svm import SvmSettings, fit_svms
from staywise.models.training import Folds, GridFit, TrainingSet
from staywise.operators.reshaping import unpivot_numeric
from staywise.sources.storage import create_small_df


class KernelSettings(NamedTuple):
    """Hyperparameters for the kernel SVM.

    ``gamma`` defaults to ``1 / (n_features * variance)``, with the variance taken over all feature
    values. ``C``, ``max_iter`` and ``tol`` are passed to the underlying linear SVM.
    """

    C: float = 1.0
    gamma: float | None = None
    n_frequencies: int = 128
    max_iter: int = 200
    tol: float = 1e-3
    seed: int = 0


class _FourierModel(NamedTuple):
    """Parameters of a linear model on random Fourier features.

    ``frequencies`` has one row per Fourier component. ``weights`` holds the cosine coefficients,
    then the sine coefficients, then the intercept.
    """

    frequencies: np.ndarray
    weights: np.ndarray

    def margin(self, inputs: np.ndarray) -> np.ndarray:
        return (
            self.weights[:-1] @ fourier_features(self.frequencies, inputs)
            + self.weights[-1]
        )


@dataclass(frozen=True, eq=False)
class KernelSvm:
    """A linear model on the random Fourier features of the inputs."""

    features: Sequence[str]
    waves: _FourierModel

    @classmethod
    def from_table(cls, model_df: DataFrame, features: Sequence[str]) -> Self:
        """Load a saved model that was fitted to the given features."""
        fourier_model = _FourierModel(
            *map(np.array, model_df.select(*_FourierModel._fields).first())
        )
        if fourier_model.frequencies.shape[1] != len(features):
            raise ValueError(
                "the saved kernel machine does not match the saved features"
            )
        return cls(tuple(features), fourier_model)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as a single row of array columns."""
        row = [values.tolist() for values in self.waves]
        return create_small_df(
            spark, [row], "frequencies array<array<double>>, weights array<double>"
        )

    def score(self, inputs: str | None = None) -> Column:
        """Return the margin, or null if any feature is null."""
        return apply_scalar_udf(
            self.waves.margin, to_double_struct(self.features, inputs)
        )


def fit(training: TrainingSet, settings: KernelSettings) -> KernelSvm:
    """Fit a kernel SVM to the full training set."""
    (fourier_model,) = _fit_subsets(training, settings, [training.folds])
    return KernelSvm(training.features, fourier_model)


def fit_grid(
    training: TrainingSet, grid: Sequence[KernelSettings], subsets: Sequence[Folds]
) -> list[GridFit]:
    """Fit the candidates sequentially, each to all fold subsets at once."""
    by_candidate = [_fit_subsets(training, settings, subsets) for settings in grid]
    return [
        GridFit(partial(_predict_margins, models), range(len(grid)))
        for models in zip(*by_candidate)
    ]


def fourier_features(frequencies: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute a cosine and a sine feature per frequency, scaled so each sample has unit norm."""
    angles = (frequencies @ inputs).astype(np.float32)
    return np.vstack([np.cos(angles), np.sin(angles)]) / len(frequencies) ** 0.5


def _fit_subsets(
    training: TrainingSet, settings: KernelSettings, subsets: Sequence[Folds]
) -> list[_FourierModel]:
    n_features = len(training.features)
    gamma = settings.gamma
    if gamma is None:
        values_df = unpivot_numeric(training.rows, training.features)
        gamma = 1 / (n_features * (values_df.agg(F.var_pop("value")).first()[0] or 1.0))
    rng = np.random.default_rng(settings.seed)
    frequencies = rng.normal(
        scale=np.sqrt(2 * gamma), size=(settings.n_frequencies, n_features)
    )

    svm_settings = SvmSettings(settings.C, settings.max_iter, settings.tol)
    fit_specs = [(folds, svm_settings) for folds in subsets]
    feature_map = partial(fourier_features, frequencies)
    weights_by_subset = fit_svms(
        training, fit_specs, 2 * settings.n_frequencies, feature_map
    )
    return [_FourierModel(frequencies, weights) for weights in weights_by_subset]


def _predict_margins(
    machines: Sequence[_FourierModel], inputs: np.ndarray
) -> np.ndarray:
    return np.array([model.margin(inputs) for model in machines])
