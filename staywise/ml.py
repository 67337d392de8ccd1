"""The modelling steps as ``pyspark.ml`` stages, for ``Pipeline`` and ``CrossValidator``.

    stages = [AccountCleaner(), FeatureEncoder(), FeatureScreen(), ChurnClassifier("RF")]
    Pipeline(stages=stages).fit(raw_train_df).save(path)
    PipelineModel.load(path).transform(raw_scoring_df)

The cleaned columns are preserved. Encoded features are added in the ``inputs`` struct column, which
:class:`InputVector` converts to a feature vector for any built-in MLlib classifier.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.columns import KEY_COL, LABEL_COL
from staywise.functions.arrays import to_double_struct
from staywise.models import families, training
from staywise.operators import cleaning, importance
from staywise.operators.encoding import INPUT_VECTOR, Encoder
from staywise.settings import SCREENING_FOREST_PARAMS
from staywise.sources.storage import Store, stage_as_parquet


class _ParamsPersistable(DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose entire state is persisted through its params."""


class _TablePersistable(_ParamsPersistable):
    """A fitted stage that persists Parquet tables alongside its params."""

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_tables(Store(self.sparkSession, path))


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _TablePersistable:
        stage = super().load(path)
        stage.load_tables(Store(self.sparkSession, path))
        return stage


class AccountCleaner(Transformer, _ParamsPersistable):
    """Cleans raw customer rows, labelled or unlabelled, and drops invalid ones."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cleaning.clean_customers(dataset, labelled=False)


class FeatureEncoderModel(Model, _TablePersistable):
    """Adds the ``inputs`` struct of target-encoded and standardised numeric features."""

    def __init__(self, encoder: Encoder | None = None):
        super().__init__()
        self.encoder = encoder

    def save_tables(self, store: Store) -> None:
        """Save the target encodings and scaling parameters."""
        self.encoder.save(store)

    def load_tables(self, store: Store) -> None:
        """Load the encoder and stage its encodings, which saving to the same path would delete."""
        loaded = Encoder.load(store)
        self.encoder = Encoder(loaded.features, stage_as_parquet(loaded.codes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoder.with_inputs(dataset).drop("n_unseen")


class FeatureEncoder(Estimator[FeatureEncoderModel], _ParamsPersistable):
    """Fits target encodings and scaling on the labelled rows of a cleaned dataset."""

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        return FeatureEncoderModel(Encoder.fit(dataset.filter(F.isnotnull(LABEL_COL))))


class FeatureScreenModel(Model, _ParamsPersistable):
    """Restricts ``inputs`` to the selected features listed in ``kept``."""

    kept = Param(Params._dummy(), "kept", "the features that remain, in input order")

    def __init__(self, kept: Sequence[str] = ()):
        super().__init__()
        self._set(kept=list(kept))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            INPUT_VECTOR, to_double_struct(self.getOrDefault(self.kept), INPUT_VECTOR)
        )


class FeatureScreen(Estimator[FeatureScreenModel], _ParamsPersistable):
    """Selects features from ``inputs`` by random forest feature importance."""

    forest = Param(Params._dummy(), "forest", "the settings of the screening forest")
    threshold = Param(
        Params._dummy(), "threshold", "the cumulative importance that is enough"
    )

    def __init__(
        self,
        forest: Mapping[str, Any] = SCREENING_FOREST_PARAMS,
        threshold: float = importance.CUMULATIVE_IMPORTANCE_THRESHOLD,
    ):
        super().__init__()
        self._set(forest=dict(forest), threshold=threshold)

    def _fit(self, dataset: DataFrame) -> FeatureScreenModel:
        forest = families.fit_model(
            _to_training_set(dataset), "RF", self.getOrDefault(self.forest)
        )
        importance_df = forest.importance(dataset.sparkSession)
        ranked_df = importance.rank_importance(
            importance_df, self.getOrDefault(self.threshold)
        )
        low_importance = importance.get_low_importance_features(ranked_df)
        return FeatureScreenModel(
            [name for name in forest.features if name not in low_importance]
        )


class _HasFamily(Params):
    family = Param(
        Params._dummy(), "family", "the model type, such as Logistic, RF or XGB"
    )


class ChurnModel(Model, _HasFamily, _TablePersistable):
    """Adds the model family's score column, such as ``prob_rf``."""

    def __init__(self, family: str = "Logistic", fitted: training.Model | None = None):
        super().__init__()
        self._set(family=family)
        self.fitted = fitted

    def save_tables(self, store: Store) -> None:
        """Save the model and its feature order."""
        families.save_model(store, self.getOrDefault(self.family), self.fitted)

    def load_tables(self, store: Store) -> None:
        """Load the saved model."""
        self.fitted = families.load_model(store, self.getOrDefault(self.family))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return families.with_scores(
            dataset, {self.getOrDefault(self.family): self.fitted}, INPUT_VECTOR
        )


class ChurnClassifier(Estimator[ChurnModel], _HasFamily, _ParamsPersistable):
    """Fits a model of the given family on labelled rows with no missing ``inputs``."""

    settings = Param(
        Params._dummy(), "settings", "the settings that differ from the defaults"
    )

    def __init__(
        self, family: str = "Logistic", settings: Mapping[str, Any] | None = None
    ):
        super().__init__()
        self._set(family=family, settings=dict(settings or {}))

    def _fit(self, dataset: DataFrame) -> ChurnModel:
        family = self.getOrDefault(self.family)
        settings = self.getOrDefault(self.settings)
        return ChurnModel(
            family, families.fit_model(_to_training_set(dataset), family, settings)
        )


class InputVector(Transformer, _ParamsPersistable):
    """Assembles ``inputs`` into a ``features`` vector, dropping rows with any null input."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assembled_df = dataset.withColumn("features", F.array(f"{INPUT_VECTOR}.*"))
        non_null_df = assembled_df.filter(
            F.forall("features", lambda value: value.isNotNull())
        )
        return non_null_df.withColumn("features", array_to_vector(F.col("features")))


def _to_training_set(dataset: DataFrame) -> training.TrainingSet:
    encoded_df = dataset.filter(F.isnotnull(LABEL_COL)).select(
        KEY_COL, LABEL_COL, f"{INPUT_VECTOR}.*"
    )
    return training.TrainingSet.of(
        encoded_df, dataset.schema[INPUT_VECTOR].dataType.names
    )
