"""L2-regularised logistic regression.

The objective is ``||coefficients||**2 / 2`` (excluding the intercept) plus ``C`` times the weighted
log loss. All candidates and folds of a search are fitted in fewer than ten shared data scans.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np

from staywise.functions.arrays import sigmoid
from staywise.models.limits import validate_settings
from staywise.models.linear import LogisticModel, margins
from staywise.models.newton import NewtonSolver, OptimisationProblem, run_solvers
from staywise.models.training import Folds, GridFit, TrainingSet


class LogisticSettings(NamedTuple):
    """Hyperparameters for logistic regression.

    Fitting stops after ``max_iter`` steps, or when the objective is within relative tolerance
    ``tol`` of its minimum, as estimated from its curvature. The only supported ``penalty`` is 'l2'.
    """

    C: float = 1.0
    class_weight: str | None = None
    max_iter: int = 100
    tol: float = 1e-12
    penalty: str = "l2"


def fit(training: TrainingSet, settings: LogisticSettings) -> LogisticModel:
    """Fit a logistic regression model to the full training set."""
    ((weights,),) = _fit_coefficients(training, [settings], [training.folds])
    return LogisticModel.at(training.features, weights)


def fit_grid(
    training: TrainingSet, grid: Sequence[LogisticSettings], subsets: Sequence[Folds]
) -> list[GridFit]:
    """Fit every candidate to every fold subset."""
    fits = []
    for candidate_weights in _fit_coefficients(training, grid, subsets):
        distinct_weights, outputs = np.unique(
            candidate_weights, axis=0, return_inverse=True
        )
        fits.append(
            GridFit(partial(_predict_probabilities, distinct_weights), outputs.tolist())
        )
    return fits


def _fit_coefficients(
    training: TrainingSet, grid: Sequence[LogisticSettings], subsets: Sequence[Folds]
) -> list[list[np.ndarray]]:
    """Return the fitted coefficients, indexed by fold subset and candidate.

    Candidates that differ only in ``tol`` or ``max_iter`` share a solver, and each takes the
    iterate that meets its own stopping criteria.
    """
    for settings in grid:
        validate_settings(settings)

    def build_problem(folds: Folds, settings: LogisticSettings) -> OptimisationProblem:
        class_weights = training.class_weights(folds, settings.class_weight)
        return OptimisationProblem(folds, tuple(settings.C * class_weights))

    stopping_criteria: dict[OptimisationProblem, list[tuple[float, int]]] = {}
    for folds, settings in product(subsets, grid):
        stopping_criteria.setdefault(build_problem(folds, settings), []).append(
            (settings.tol, settings.max_iter)
        )
    solvers = {
        problem: NewtonSolver(problem, np.zeros(len(training.features) + 1))
        for problem in stopping_criteria
    }

    def is_done(solver: NewtonSolver) -> bool:
        return all(
            solver.result(*criteria) for criteria in stopping_criteria[solver.problem]
        )

    run_solvers(training, list(solvers.values()), is_done)
    return [
        [
            solvers[build_problem(folds, params)]
            .result(params.tol, params.max_iter)
            .coefficients
            for params in grid
        ]
        for folds in subsets
    ]


def _predict_probabilities(points: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return sigmoid(margins(points, inputs))
