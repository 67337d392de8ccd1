"""Training data and fitted model types shared by all model families."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple, Protocol, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import FOLD_COL, KEY_COL, LABEL_COL, LEFT, STAYED
from staywise.functions.logic import all_not_null
from staywise.models.limits import validate_values
from staywise.operators.ranking import Quantiles, exact_quantiles
from staywise.sources.storage import stage_as_parquet

ROW_HASH = "_token"

_MIN_ROWS_TO_STAGE = 500_000

# IDs of the folds that a single fit trains on.
Folds = tuple[int, ...]


class Model(Protocol):
    """A fitted model. Its size depends on its settings, never on the number of customers."""

    features: Sequence[str]

    def score(self, inputs: str | None = None) -> Column:
        """Score encoded features from the ``inputs`` struct, or top-level columns if it is None.

        A higher score means more likely to stay. The score is null if any feature is null.
        """

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame for storage."""


class GridFit(NamedTuple):
    """All candidates of a grid, fitted to the same rows.

    ``predict`` maps inputs of shape (n_features, n_rows) to scores of shape (n_outputs, n_rows).
    ``outputs`` holds each candidate's output index; candidates with identical fits share one.
    """

    predict: Callable[[np.ndarray], np.ndarray]
    outputs: Sequence[int]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows with no null features, along with row counts per fold and label.

    Each row carries a hash of its key in ``ROW_HASH``. All row sampling derives from this hash, so
    fits are independent of partitioning and row order, and task retries are deterministic.
    """

    rows: DataFrame
    features: Sequence[str]
    counts: Mapping[tuple[int, int], int]
    _quantiles: dict[tuple[Fraction, ...], dict[str, Quantiles]] = field(
        default_factory=dict
    )

    @classmethod
    def of(cls, encoded_df: DataFrame, features: Sequence[str]) -> Self:
        """Build a training set from rows with no null features. A missing fold column means 0."""
        fold = F.col(FOLD_COL) if FOLD_COL in encoded_df.columns else F.lit(0)
        complete_df = encoded_df.filter(all_not_null(features))
        staged_df = stage_as_parquet(
            complete_df.select(
                F.xxhash64(KEY_COL).alias(ROW_HASH),
                fold.alias(FOLD_COL),
                LABEL_COL,
                *features,
            )
        )
        counts = staged_df.groupBy(FOLD_COL, LABEL_COL).count().collect()
        return cls(
            staged_df, tuple(features), {(fold, label): n for fold, label, n in counts}
        )

    @property
    def folds(self) -> Folds:
        """The sorted IDs of the non-empty folds."""
        return tuple(sorted({fold for fold, _ in self.counts}))

    @property
    def cores(self) -> int:
        """The number of tasks that can run concurrently (Spark's default parallelism)."""
        return self.rows.sparkSession.sparkContext.defaultParallelism

    def quantiles(self, probabilities: tuple[Fraction, ...]) -> list[Quantiles]:
        """Return each feature's exact quantiles, cached for reuse across tree models."""
        if probabilities not in self._quantiles:
            self._quantiles[probabilities] = exact_quantiles(
                self.rows, self.features, probabilities, self.size()
            )
        return [self._quantiles[probabilities][name] for name in self.features]

    @property
    def is_small(self) -> bool:
        """Whether the dataset is small enough that it may have fewer files than there are cores."""
        return self.size() <= self.cores * _MIN_ROWS_TO_STAGE

    def within(self, folds: range) -> Self:
        """Filter to the given folds without staging the data again."""
        counts = {
            (fold, label): n
            for (fold, label), n in self.counts.items()
            if fold in folds
        }
        return type(self)(
            self.rows.filter(F.col(FOLD_COL).isin(*folds)), self.features, counts
        )

    def size(self, folds: Folds | None = None) -> int:
        """Return the row count of the given folds, or of all folds by default."""
        return sum(
            n for (fold, _), n in self.counts.items() if folds is None or fold in folds
        )

    def class_sizes(self, folds: Folds) -> np.ndarray:
        """Return the left and stayed row counts in the given folds. Raises if either is zero."""
        sizes = [
            sum(self.counts.get((fold, y), 0) for fold in folds) for y in (LEFT, STAYED)
        ]
        if 0 in sizes:
            fold_suffix = (
                "" if folds == self.folds else f" of fold {', '.join(map(str, folds))}"
            )
            raise ValueError(
                f"the complete training rows{fold_suffix} must hold both classes, "
                f"but {sizes[LEFT]} left and {sizes[STAYED]} stayed"
            )
        return np.array(sizes)

    def class_weights(self, folds: Folds, class_weight: str | None) -> np.ndarray:
        """Return the left and stayed class weights: 1 each, or inverse frequency if 'balanced'."""
        validate_values({"class_weight": class_weight})
        sizes = self.class_sizes(folds)
        return np.ones(2) if class_weight is None else sizes.sum() / (2 * sizes)
