"""Exhaustive grid search with cross-validation.

Unlike ``CrossValidator``, which fits candidates one by one, each model family fits its whole grid
for all folds in shared scans. One more scan then evaluates every candidate on every fold.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, product
from statistics import fmean
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import FOLD_COL, KEY_COL, LABEL_COL, SCORE_COLUMNS
from staywise.models.families import family
from staywise.models.held_out import RANK_SCORINGS, SCORINGS, compute_held_out_scores
from staywise.models.training import TrainingSet
from staywise.operators.encoding import Encoder
from staywise.operators.splitting import N_FOLDS
from staywise.sources.storage import Store, create_small_df

ParamGrid = Mapping[str, Sequence[Any]]

_FOLD_SCORES_TABLE = "fold_scores"


@dataclass(frozen=True)
class Search:
    """Each candidate's parameters and per-fold scores from a grid search over ``n`` rows."""

    model_type: str
    scoring: str
    n: int
    candidates: Sequence[Mapping[str, Any]]
    fold_scores: Sequence[Sequence[float]]

    @property
    def mean_scores(self) -> list[float]:
        """Each candidate's unweighted mean score across folds."""
        return [fmean(scores) for scores in self.fold_scores]

    @property
    def best(self) -> int:
        """The index of the candidate with the highest mean score; ties go to the first."""
        return int(np.argmax(self.mean_scores))

    @property
    def best_params(self) -> Mapping[str, Any]:
        """The parameters of the best candidate."""
        return self.candidates[self.best]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate, with its parameters as JSON."""
        best_idx = self.best
        rows = [
            (
                self.model_type,
                idx,
                json.dumps(params),
                self.n,
                mean_score,
                idx == best_idx,
            )
            for idx, (params, mean_score) in enumerate(
                zip(self.candidates, self.mean_scores)
            )
        ]
        columns_ddl = (
            "candidate int, params string, n bigint, mean_score double, best boolean"
        )
        return create_small_df(spark, rows, f"model_type string, {columns_ddl}")

    def save(self, store: Store) -> None:
        """Overwrite the ``fold_scores`` and ``best`` tables in ``store``."""
        rows = [
            (
                self.model_type,
                self.scoring,
                self.n,
                idx,
                json.dumps(params),
                fold,
                score,
            )
            for idx, (params, scores) in enumerate(
                zip(self.candidates, self.fold_scores)
            )
            for fold, score in enumerate(scores)
        ]
        columns_ddl = "n bigint, candidate int, params string, fold int, score double"
        store.write_rows(
            _FOLD_SCORES_TABLE,
            rows,
            f"model_type string, scoring string, {columns_ddl}",
        )
        store.write("best", self.to_table(store.spark).filter("best").drop("best"))

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a result written by :meth:`save`."""
        rows = store.read_finished(_FOLD_SCORES_TABLE).collect()
        rows.sort(key=lambda row: (row.candidate, row.fold))
        by_candidate = [
            list(group) for _, group in groupby(rows, lambda row: row.candidate)
        ]
        return cls(
            rows[0].model_type,
            rows[0].scoring,
            rows[0].n,
            [json.loads(group[0].params) for group in by_candidate],
            [[row.score for row in group] for group in by_candidate],
        )


def expand_grid(grid: ParamGrid) -> list[dict[str, Any]]:
    """Return every combination of the grid's values, with the last parameter varying fastest."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def build_candidate_settings(
    model_type: str, grid: ParamGrid, *scorings: str
) -> list[Any]:
    """Build each candidate's full settings. Raises for an invalid grid or unsupported metric."""
    settings = [family(model_type).settings(params) for params in expand_grid(grid)]
    if not settings:
        raise ValueError(f"the grid for {model_type} has no candidate")
    supported = SCORINGS if model_type in SCORE_COLUMNS else RANK_SCORINGS
    if unsupported := ", ".join(
        repr(name) for name in scorings if name not in supported
    ):
        raise ValueError(
            f"{model_type} can be scored by {', '.join(supported)}, not by {unsupported}"
        )
    return settings


def cross_validate(
    training: TrainingSet,
    model_type: str,
    grid: ParamGrid,
    scoring: str = "roc_auc",
    n_folds: int = N_FOLDS,
) -> Search:
    """Evaluate every candidate on each fold after fitting it to the remaining folds."""
    return cross_validate_multi_metric(training, model_type, grid, [scoring], n_folds)[
        0
    ]


def cross_validate_multi_metric(
    training: TrainingSet,
    model_type: str,
    grid: ParamGrid,
    scorings: Sequence[str],
    n_folds: int = N_FOLDS,
) -> list[Search]:
    """Run :func:`cross_validate` for several metrics, reusing the same fitted models."""
    settings = build_candidate_settings(model_type, grid, *scorings)
    folds = range(n_folds)
    for subset in [training.folds, *((fold,) for fold in folds)]:
        training.class_sizes(subset)

    train_subsets = [tuple(other for other in folds if other != fold) for fold in folds]
    fits = family(model_type).fit_grid(training, settings, train_subsets)
    scores = compute_held_out_scores(training, fits, scorings)
    return [
        Search(model_type, name, training.size(), expand_grid(grid), scores[name])
        for name in scorings
    ]


def cross_validate_with_fold_encoding(
    folded_df: DataFrame,
    model_type: str,
    grid: ParamGrid,
    scoring: str = "roc_auc",
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate cleaned rows, refitting target encoding and scaling without each fold.

    Target encoding fitted once on all training rows leaks every fold's labels, which inflates
    scores for features with rare values. Here a held-out fold never influences the model that is
    evaluated on it. Returns one row per candidate and fold.
    """
    settings = build_candidate_settings(model_type, grid, scoring)
    encoders = Encoder.fit_out_of_fold(folded_df, n_folds)
    # Each encoder adds two folds to the union: its held-out rows keep the ID `fold`, and its
    # training rows get the ID `n_folds + fold`.
    encoded_dfs = [
        encoder.encode(folded_df, keep=[KEY_COL, FOLD_COL, LABEL_COL]).withColumn(
            FOLD_COL, F.when(F.col(FOLD_COL) == fold, fold).otherwise(n_folds + fold)
        )
        for fold, encoder in enumerate(encoders)
    ]
    combined = TrainingSet.of(reduce(DataFrame.union, encoded_dfs), encoders[0].names())
    held_out_folds = range(n_folds)
    train_folds = range(n_folds, 2 * n_folds)

    fits = family(model_type).fit_grid(
        combined.within(train_folds), settings, list(zip(train_folds))
    )
    by_candidate = compute_held_out_scores(
        combined.within(held_out_folds), fits, [scoring]
    )[scoring]
    rows = [
        (
            json.dumps(params),
            fold,
            combined.size((train_folds[fold],)),
            combined.size((fold,)),
            score,
        )
        for params, scores in zip(expand_grid(grid), by_candidate)
        for fold, score in enumerate(scores)
    ]
    schema = "params string, fold int, n_fit bigint, n_held bigint, score double"
    return create_small_df(folded_df.sparkSession, rows, schema)
