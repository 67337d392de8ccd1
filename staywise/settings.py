"""Configuration for a modelling run, including the defaults used by the jobs."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from staywise.columns import DECILE_FEATURES
from staywise.models.families import family
from staywise.models.search import ParamGrid, build_candidate_settings
from staywise.operators.importance import CUMULATIVE_IMPORTANCE_THRESHOLD
from staywise.operators.splitting import N_FOLDS, TEST_FRACTION

# Hyperparameter grid for each model family. Unlisted parameters keep the family's defaults.
PARAM_GRIDS: Mapping[str, ParamGrid] = {
    "Logistic": {
        "C": [0.1, 1, 5, 10, 25, 50],
        "class_weight": [None, "balanced"],
        "max_iter": [100, 200, 500],
        "tol": [1e-7, 1e-5, 1e-4],
    },
    "RF": {
        "max_depth": [2, 3, 4],
        "max_features": [4, 6, 8],
        "n_estimators": [300, 1000, 3000],
    },
    "XGB": {
        "gamma": [30],
        "learning_rate": [0.3],
        "max_depth": [2],
        "reg_alpha": [3],
        "reg_lambda": [3],
    },
}

# A wider grid around the single boosting candidate above.
WIDE_BOOSTING_GRID: ParamGrid = {
    "gamma": [30, 100],
    "learning_rate": [0.3, 1],
    "max_depth": [2, 3, 4],
    "reg_alpha": [3, 10],
    "reg_lambda": [3, 10],
}

# Hyperparameters of the random forest whose importances drive feature selection.
SCREENING_FOREST_PARAMS: Mapping[str, Any] = {
    "n_estimators": 10_000,
    "max_depth": 4,
    "min_samples_split": 20,
    "min_samples_leaf": 10,
    "seed": 1,
}


@dataclass(frozen=True)
class Settings:
    """Run configuration, validated on creation to fail fast before hours of data preparation."""

    version: str = "v3"
    test_share: float = TEST_FRACTION
    split_seed: int = 0
    n_folds: int = N_FOLDS
    scoring: str = "roc_auc"
    model_types: Sequence[str] = ("Logistic", "RF", "XGB")
    grids: Mapping[str, ParamGrid] = field(default_factory=dict)
    screening_forest: Mapping[str, Any] = field(
        default_factory=lambda: SCREENING_FOREST_PARAMS
    )
    trivial_beyond: float = CUMULATIVE_IMPORTANCE_THRESHOLD
    decile_features: Sequence[str] = DECILE_FEATURES

    def __post_init__(self) -> None:
        if self.n_folds < 2 or not self.model_types:
            raise ValueError("a run needs at least two folds and one model type")
        if not 0 < self.test_share < 1 or not 0 < self.trivial_beyond:
            raise ValueError(
                "test_share must lie between 0 and 1, and trivial_beyond above 0"
            )
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.version):
            raise ValueError(
                f"the version {self.version!r} cannot be part of a folder's name"
            )
        family("RF").settings(self.screening_forest)
        for model_type in [*self.model_types, *self.grids]:
            build_candidate_settings(model_type, self.grid(model_type), self.scoring)

    def grid(self, model_type: str) -> ParamGrid:
        """Return the grid from ``grids`` or ``PARAM_GRIDS``, else an empty one (defaults only)."""
        return self.grids.get(model_type, PARAM_GRIDS.get(model_type, {}))

    def search_name(self, model_type: str) -> str:
        """Return the name under which a model family's grid search results are saved."""
        return f"{self.version}_{model_type}"

    def model_name(self, model_type: str) -> str:
        """Return the name under which a model family's refitted best model is saved."""
        return f"{self.search_name(model_type)}_final"


DEFAULT_SETTINGS = Settings()
