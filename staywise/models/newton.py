"""Newton's method for L2-regularised linear models, with any number of fits sharing each data scan.

Target-encoded features have far less variance than scaled numeric ones, so gradient methods such as
MLlib's need a hundred or more scans per fit. Newton's method is invariant to feature scale.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np

from staywise.functions.arrays import sigmoid
from staywise.models.blocks import Block, CachedBlocks
from staywise.models.training import Folds, TrainingSet

# Relative changes in the objective below this threshold are floating-point error.
PRECISION = 1e-13

_CHUNK_ROWS = 4_096


class OptimisationProblem(NamedTuple):
    """Minimise ``||coefficients||**2 / 2`` (excluding the intercept) plus the cost-weighted loss.

    ``costs`` holds the loss weights of the left and stayed classes, in that order. For a row with
    signed margin ``m``, the loss is ``width * ln(1 + exp((knee - m) / width))``: a hinge at
    ``knee``, smoothed over ``width``. The defaults give the log loss.
    """

    folds: Folds
    costs: tuple[float, float]
    knee: float = 0.0
    width: float = 1.0


class NewtonIterate(NamedTuple):
    """A coefficient vector (intercept last) with the objective and Newton step evaluated at it.

    ``gap`` is the decrease in the objective predicted for the next ``step``. ``slack`` is the
    duality gap that would remain at the minimum under the unsmoothed hinge loss.
    """

    coefficients: np.ndarray
    objective: float
    step: np.ndarray
    gap: float
    slack: float


@dataclass(eq=False)
class NewtonSolver:
    """Solver state for one optimisation problem.

    ``path`` holds the accepted iterates, and ``trial`` the coefficients the next scan evaluates.
    """

    problem: OptimisationProblem
    trial: np.ndarray
    path: list[NewtonIterate] = field(default_factory=list)

    def advance(self, iterate: NewtonIterate) -> None:
        """Accept the iterate and take a Newton step, or halve the last step if it overshot."""
        if self.path and iterate.objective > self.path[-1].objective * (1 + PRECISION):
            self.trial = (self.path[-1].coefficients + self.trial) / 2
        else:
            self.path.append(iterate)
            self.trial = self.trial - iterate.step

    def result(self, tol: float, max_iter: int) -> NewtonIterate | None:
        """Return the first iterate that meets the stopping criteria, or None if none has yet."""
        for n_steps, iterate in enumerate(self.path):
            if (
                iterate.gap <= max(tol, PRECISION) * iterate.objective
                or n_steps >= max_iter
            ):
                return iterate
        return None


def run_solvers(
    training: TrainingSet,
    solvers: Sequence[NewtonSolver],
    is_done: Callable[[NewtonSolver], bool],
    terms_of: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> None:
    """Run all solvers to completion. ``terms_of`` is an optional feature map applied in tasks."""
    compute_derivatives = partial(_compute_loss_derivatives, terms_of)
    job_bytes = 8 * (len(solvers[0].trial) + 1) ** 2
    with CachedBlocks(training, len(solvers), np.asarray) as blocks:
        while jobs := {
            idx: (s.problem, s.trial) for idx, s in enumerate(solvers) if not is_done(s)
        }:
            for idx, result in blocks.reduce(
                jobs, compute_derivatives, _compute_newton_step, job_bytes
            ).items():
                if not np.isfinite(result).all():
                    raise ValueError("the features are too large for a linear fit")
                (objective, gap, slack), step = result[:3], result[3:]
                solvers[idx].advance(
                    NewtonIterate(solvers[idx].trial, objective, step, gap, slack)
                )


def _compute_loss_derivatives(
    terms_of: Callable, block: Block, job: tuple[OptimisationProblem, np.ndarray]
) -> np.ndarray:
    """Return a block's loss, slack, gradient and Hessian at the trial point as one flat vector."""
    problem, trial = job
    block = block.around(problem.folds)
    row_costs = np.take(problem.costs, block.label) * block.in_folds(problem.folds)
    loss = 0.0
    slack = 0.0
    gradient = np.zeros(len(trial))
    hessian = np.zeros((len(trial),) * 2)
    for start in range(0, len(row_costs), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        costs = row_costs[chunk]
        sign = 2.0 * block.label[chunk] - 1
        terms = np.vstack([terms_of(block.inputs[:, chunk]), np.ones(len(costs))])
        margin_violation = problem.knee - sign * (trial @ terms)
        slope = sigmoid(margin_violation / problem.width)
        hinge = np.maximum(margin_violation, 0)
        smoothing = problem.width * np.log1p(
            np.exp(-np.abs(margin_violation) / problem.width)
        )
        loss += costs @ (hinge + smoothing)
        slack += costs @ (hinge - slope * margin_violation)
        gradient -= terms @ (costs * sign * slope)
        # A small epsilon keeps the Hessian invertible when no row is near the hinge point.
        terms *= np.sqrt(costs * slope * (1 - slope) / problem.width + PRECISION**2)
        hessian += terms @ terms.T
    return np.concatenate([[loss, slack], gradient, hessian.ravel()])


def _compute_newton_step(
    job: tuple[OptimisationProblem, np.ndarray], sums: np.ndarray
) -> np.ndarray:
    """Return the objective, gap, slack and Newton step as one flat vector."""
    _, trial = job
    (loss, slack), gradient, hessian = np.split(sums, [2, 2 + len(trial)])
    penalty_mask = np.append(np.ones(len(trial) - 1), 0.0)
    gradient = gradient + penalty_mask * trial
    step = np.linalg.solve(
        hessian.reshape(len(trial), -1) + np.diag(penalty_mask), gradient
    )
    return np.concatenate(
        [[loss + penalty_mask @ trial**2 / 2, gradient @ step / 2, slack], step]
    )
