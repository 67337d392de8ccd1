"""Registry of the model types that can be tuned, fitted and saved."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from staywise.columns import SCORE_COLUMNS
from staywise.models import boosting, forest, kernel, logistic, svm
from staywise.models.limits import validate_settings
from staywise.models.linear import LinearModel, LogisticModel
from staywise.models.training import Folds, GridFit, Model, TrainingSet
from staywise.models.trees import BoostedTrees, Forest
from staywise.sources.storage import Store

NODES_TABLE = "saved_nodes"

_FEATURES_TABLE = "model_features"


class Family(NamedTuple):
    """A model type's settings class, fit and load functions, storage table and score column."""

    settings_type: type
    fit: Callable[[TrainingSet, Any], Model]
    fit_grid: Callable[[TrainingSet, Sequence[Any], Sequence[Folds]], list[GridFit]]
    from_table: Callable[[DataFrame, Sequence[str]], Model]
    table: str
    score_column: str

    def settings(self, params: Mapping[str, Any]) -> Any:
        """Build and validate the family's settings, overriding the defaults with ``params``."""
        unknown = sorted(set(params) - set(self.settings_type._fields))
        if unknown:
            raise ValueError(
                f"{self.settings_type.__name__} has no setting {', '.join(unknown)}"
            )
        settings = self.settings_type(**params)
        validate_settings(settings)
        return settings


_FAMILIES = {
    "Logistic": Family(
        logistic.LogisticSettings,
        logistic.fit,
        logistic.fit_grid,
        LogisticModel.from_table,
        table="saved_weights",
        score_column=SCORE_COLUMNS["Logistic"],
    ),
    "RF": Family(
        forest.ForestSettings,
        forest.fit,
        forest.fit_grid,
        Forest.from_table,
        table=NODES_TABLE,
        score_column=SCORE_COLUMNS["RF"],
    ),
    "XGB": Family(
        boosting.BoostingSettings,
        boosting.fit,
        boosting.fit_grid,
        BoostedTrees.from_table,
        table=NODES_TABLE,
        score_column=SCORE_COLUMNS["XGB"],
    ),
    "SVM": Family(
        svm.SvmSettings,
        svm.fit,
        svm.fit_grid,
        LinearModel.from_table,
        table="saved_svm_weights",
        score_column="margin_svm",
    ),
    "KernelSVM": Family(
        kernel.KernelSettings,
        kernel.fit,
        kernel.fit_grid,
        kernel.KernelSvm.from_table,
        table="saved_kernel_svm",
        score_column="margin_kernel_svm",
    ),
}


def family(model_type: str) -> Family:
    """Look up the model family registered under ``model_type``."""
    if model_type not in _FAMILIES:
        raise ValueError(
            f"unknown model type {model_type!r}; choose from {', '.join(_FAMILIES)}"
        )
    return _FAMILIES[model_type]


def fit_model(
    training: TrainingSet, model_type: str, params: Mapping[str, Any]
) -> Model:
    """Fit a model of the given type on the full training set."""
    model_family = family(model_type)
    return model_family.fit(training, model_family.settings(params))


def score_columns(models: Mapping[str, Model]) -> dict[str, str]:
    """Map each model type to the name of its score column."""
    return {model_type: family(model_type).score_column for model_type in models}


def with_scores(
    rows: DataFrame, models: Mapping[str, Model], inputs_col: str | None = None
) -> DataFrame:
    """Add a score column per model type, from the encoded columns or the ``inputs_col`` struct."""
    score_cols = score_columns(models)
    return rows.withColumns(
        {
            score_cols[model_type]: model.score(inputs_col)
            for model_type, model in models.items()
        }
    )


def save_model(store: Store, model_type: str, model: Model) -> None:
    """Atomically replace the model and its ordered feature list in ``store``."""
    with store.new_version() as version:
        version.write(family(model_type).table, model.to_table(store.spark).coalesce(1))
        version.write_feature_list(_FEATURES_TABLE, model.features)


def load_model(store: Store, model_type: str) -> Model:
    """Load a model written by :func:`save_model`."""
    model_family = family(model_type)
    version = store.current_version()
    features = version.read_feature_list(_FEATURES_TABLE)
    return model_family.from_table(version.read_finished(model_family.table), features)
