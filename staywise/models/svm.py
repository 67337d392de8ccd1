"""Linear support vector machines. Their margins rank customers but are not probabilities.

The hinge loss is smoothed so that Newton's method applies, and the smoothing is then reduced until
the duality gap is within tolerance (based on Lee and Mangasarian, SSVM, 2001). This takes about
twenty data scans, whereas MLlib's ``LinearSVC`` takes hundreds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from typing import NamedTuple

import numpy as np

from staywise.models.linear import LinearModel, margins
from staywise.models.newton import (
    NewtonSolver,
    NewtonIterate,
    OptimisationProblem,
    run_solvers,
)
from staywise.models.training import Folds, GridFit, TrainingSet

_SMOOTHING_REDUCTION_FACTOR = 3


class SvmSettings(NamedTuple):
    """Hyperparameters for the linear SVM.

    The objective is ``||coefficients||**2 / 2`` plus ``C`` times the total hinge loss. Fitting
    stops within roughly relative tolerance ``tol`` of the minimum, or after ``max_iter`` scans.
    """

    C: float = 1.0
    max_iter: int = 200
    tol: float = 1e-3


@dataclass(eq=False, kw_only=True)
class _SmoothedHingeSolver(NewtonSolver):
    """Newton solver that warm-restarts with less smoothing whenever smoothing error dominates."""

    settings: SvmSettings
    scans: int = 0
    done: bool = False

    def advance(self, iterate: NewtonIterate) -> None:
        super().advance(iterate)
        self.scans += 1
        last = self.path[-1]
        converged = last.gap + last.slack <= self.settings.tol * last.objective
        self.done = converged or self.scans >= self.settings.max_iter
        if not self.done and last.gap < last.slack / 10:
            self.problem = self.problem._replace(
                width=self.problem.width / _SMOOTHING_REDUCTION_FACTOR
            )
            self.path = []


def fit(training: TrainingSet, settings: SvmSettings) -> LinearModel:
    """Fit a linear SVM to the full training set."""
    (weights,) = fit_svms(
        training, [(training.folds, settings)], len(training.features)
    )
    return LinearModel.at(training.features, weights)


def fit_grid(
    training: TrainingSet, grid: Sequence[SvmSettings], subsets: Sequence[Folds]
) -> list[GridFit]:
    """Fit every candidate to every fold subset."""
    all_weights = fit_svms(
        training, list(product(subsets, grid)), len(training.features)
    )
    outputs = range(len(grid))
    return [
        GridFit(partial(margins, np.array(weights)), outputs)
        for weights in batched(all_weights, len(grid))
    ]


def fit_svms(
    training: TrainingSet,
    fit_specs: Sequence[tuple[Folds, SvmSettings]],
    n_terms: int,
    feature_map: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> list[np.ndarray]:
    """Fit several SVMs to ``feature_map(inputs)`` in shared scans and return their coefficients."""
    solvers = []
    for folds, settings in fit_specs:
        if settings.C <= 0:
            raise ValueError("C must be positive")
        problem = OptimisationProblem(
            folds, tuple(settings.C * training.class_weights(folds, None)), knee=1.0
        )
        solvers.append(
            _SmoothedHingeSolver(problem, np.zeros(n_terms + 1), settings=settings)
        )
    run_solvers(training, solvers, lambda solver: solver.done, feature_map)
    return [solver.path[-1].coefficients for solver in solvers]
