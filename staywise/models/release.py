"""Model releases, which bundle everything scoring needs: a fitted encoder and its models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.columns import KEY_COL, LABEL_COL, NUMERIC, SCORE_COLUMNS
from staywise.functions.logic import all_not_null
from staywise.models.families import (
    NODES_TABLE,
    family,
    fit_model,
    score_columns,
    with_scores,
)
from staywise.models.training import Model, TrainingSet
from staywise.operators.encoding import INPUT_VECTOR, Encoder, load_features
from staywise.operators.importance import compute_forest_importance
from staywise.sources.storage import Store

_MODEL_LIST_NAME = "saved_models"


@dataclass(frozen=True)
class Release:
    """A fitted encoder and the models trained on its output.

    Persisted in the tables saved_features, saved_codes, saved_weights and saved_nodes.
    """

    encoder: Encoder
    models: Mapping[str, Model]

    @classmethod
    def fit(cls, train: DataFrame, model_types: Sequence[str]) -> Self:
        """Fit the encoder and one model of each type to cleaned rows, using default settings."""
        encoder = Encoder.fit(train)
        training = TrainingSet.of(
            encoder.encode(train, keep=[KEY_COL, LABEL_COL]), encoder.names()
        )
        return cls(
            encoder,
            {
                model_type: fit_model(training, model_type, {})
                for model_type in model_types
            },
        )

    @classmethod
    def load(cls, store: Store, model_types: Sequence[str] | None = None) -> Self:
        """Load the encoder and the requested models; other models' tables need not exist.

        ``model_types`` defaults to the release's saved model list, falling back to the three
        standard model types in ``SCORE_COLUMNS``.
        """
        store = store.current_version()
        if model_types is None and store.finished(_MODEL_LIST_NAME):
            model_types = [
                model_type
                for _, model_type in sorted(store.read(_MODEL_LIST_NAME).collect())
            ]
        elif model_types is None:
            model_types = list(SCORE_COLUMNS)
        encoder = Encoder.load(store)
        families = {model_type: family(model_type) for model_type in model_types}
        tables = {
            name: store.read(name)
            for name in {model_family.table for model_family in families.values()}
        }
        models = {
            model_type: model_family.from_table(
                tables[model_family.table], encoder.names()
            )
            for model_type, model_family in families.items()
        }
        return cls(encoder, models)

    def save(self, store: Store) -> None:
        """Replace the release in ``store``. Readers see the old one until the write completes."""
        tables: dict[str, list[DataFrame]] = {}
        for model_type, model in self.models.items():
            tables.setdefault(family(model_type).table, []).append(
                model.to_table(store.spark)
            )
        with store.new_version() as version:
            self.encoder.write_tables(version)
            for name, model_dfs in tables.items():
                version.write(
                    name, reduce(DataFrame.unionByName, model_dfs).coalesce(1)
                )
            model_list_rows = enumerate(self.models, start=1)
            version.write_rows(
                _MODEL_LIST_NAME, model_list_rows, "slot int, model_type string"
            )

    @property
    def score_columns(self) -> dict[str, str]:
        """The score column name for each model type."""
        return score_columns(self.models)

    def score(self, cleaned_df: DataFrame) -> DataFrame:
        """Add a score column for each model. Scores are null where any numeric input is null."""
        scored_df = with_scores(
            self.encoder.with_inputs(cleaned_df), self.models, INPUT_VECTOR
        )
        return scored_df.select(*cleaned_df.columns, *self.score_columns.values())

    def scorable(self, cleaned_df: DataFrame) -> DataFrame:
        """Filter to the rows that can be scored: those with no null numeric inputs."""
        return cleaned_df.filter(all_not_null(self.encoder.names(NUMERIC)))


def load_feature_importance(store: Store) -> DataFrame:
    """Compute feature importances from the random forest of a saved release."""
    store = store.current_version()
    forest_df = store.read(NODES_TABLE).filter(F.col("model_type") == "RF")
    return compute_forest_importance(
        forest_df, [feature.name for feature in load_features(store)]
    )
