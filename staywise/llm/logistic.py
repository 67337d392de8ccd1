"""Logistic regression on sparse hashed features from a size-limited sample."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from staywise.functions.arrays import sigmoid
from staywise.llm import ragged
from staywise.llm.batches import record, slice_by_size

SPARSE_ROW_SCHEMA = "struct<columns: array<int>, values: array<float>>"

_ENTRIES_PER_SLICE = 2**19
_LBFGS_HISTORY_SIZE = 10

# Maps weights to the objective's value and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """A sparse matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_hashes(cls, bits: int, *groups: tuple[np.ndarray, np.ndarray]) -> Self:
        """Bucket ragged hashes into ``2**bits`` columns per group, as square-root term frequencies.

        This gives each group in a row unit L2 norm regardless of text length, and keeps any single
        n-gram from dominating.
        """
        n_rows = len(groups[0][1]) - 1
        totals = np.stack([np.diff(group_offsets) for _, group_offsets in groups], 1)
        keys = [
            ragged.offsets_to_row_ids(offsets) * len(groups) + group_index << bits
            | (hashes >> 64 - bits).view(int)
            for group_index, (hashes, offsets) in enumerate(groups)
        ]
        width = len(groups) << bits
        downcast_keys = np.concatenate(keys).astype(np.min_scalar_type(n_rows * width))
        flat_indices, counts = np.unique(downcast_keys, return_counts=True)
        values = np.sqrt(
            counts / totals.ravel()[flat_indices >> bits], dtype=np.float32
        )
        offsets = flat_indices.searchsorted(
            np.arange(n_rows + 1, dtype=flat_indices.dtype) * width
        )
        return cls((flat_indices % width).astype(np.int32), values, offsets)

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> Self:
        """Build a matrix from an Arrow array matching ``SPARSE_ROW_SCHEMA``."""
        columns, offsets = ragged.from_lists(rows.field("columns"))
        return cls(columns, rows.field("values").flatten().to_numpy(), offsets)

    def to_arrow(self) -> pa.StructArray:
        """Convert the matrix to an Arrow array matching ``SPARSE_ROW_SCHEMA``."""
        columns = ragged.to_lists(self.columns, self.offsets)
        return record(
            columns=columns, values=ragged.to_lists(self.values, self.offsets)
        )

    def rows(self, row_slice: slice) -> Self:
        """Return a contiguous range of rows without copying their entries."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        entry_slice = slice(offsets[0], offsets[-1])
        return type(self)(
            self.columns[entry_slice], self.values[entry_slice], offsets - offsets[0]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        sums = [
            ragged.sum_rows(weights.take(p.columns) * p.values, p.offsets)
            for p in self._parts()
        ]
        return np.concatenate([[], *sums])

    def combine(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of the rows, i.e. ``X.T @ row_weights``."""
        total = np.zeros(width)
        for part in self._parts():
            part_weights, row_weights = np.split(row_weights, [len(part.offsets) - 1])
            np.add.at(
                total,
                part.columns,
                part_weights.repeat(np.diff(part.offsets)) * part.values,
            )
        return total

    def _parts(self) -> list[Self]:
        return [
            self.rows(row_slice)
            for row_slice in slice_by_size(np.diff(self.offsets), _ENTRIES_PER_SLICE)
        ]


class LinearScorer(NamedTuple):
    """A linear model that predicts log-odds from features."""

    weights: np.ndarray
    intercept: float

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return features.dot(self.weights) + self.intercept

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return sigmoid(self.margins(features))

    def calibrated(self, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Return a model calibrated on held-out margins and labels by Platt scaling (Platt, 1999)."""
        n_negative = np.sum(labels == 0)
        n_positive = np.sum(labels == 1)
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        margin_features = SparseRows(
            np.zeros(len(margins), int), margins, np.arange(len(margins) + 1)
        )
        (slope,), bias = fit_logistic(margin_features, targets, width=1, l2=1e-3)
        return type(self)(slope * self.weights, slope * self.intercept + bias)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    width: int,
    l2: float,
    penalty: Objective | None = None,
) -> LinearScorer:
    """Minimise total log loss plus ``l2 / 2 * ||weights||^2`` and an optional ``penalty``.

    Each class gets a featureless pseudo-count of 0.5, which keeps the intercept finite when a class
    is missing. With no training rows, every predicted probability is 0.5.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        targets = np.append(labels, 0.5)
        margins = np.append(features.dot(weights), 0) + params[-1]
        residuals = sigmoid(margins) - targets
        penalty_loss, penalty_gradient = penalty(weights) if penalty else (0, 0)
        loss = (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + l2 * weights @ weights / 2
        )
        gradient = (
            features.combine(residuals[:-1], width) + l2 * weights + penalty_gradient
        )
        return loss + penalty_loss, np.append(gradient, residuals.sum())

    solution = minimise_lbfgs(objective, np.zeros(width + 1))
    return LinearScorer(solution[:-1], float(solution[-1]))


def minimise_lbfgs(
    objective: Objective,
    params: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 300,
) -> np.ndarray:
    """Minimise a convex objective with L-BFGS until the relative improvement is within ``tolerance``."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if improvement <= tolerance * value or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
