"""Jobs that fit a single model with fixed hyperparameters on the training set."""

from collections.abc import Mapping
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise import ml
from staywise.columns import (
    KEY_COL,
    LABEL_COL,
    SNAPSHOT_COL,
    SPLIT_COL,
    TEST,
    get_feature_names,
)
from staywise.models import families, logistic, svm
from staywise.models.linear import LinearModel
from staywise.models.release import Release
from staywise.models.training import TrainingSet
from staywise.operators import metrics
from staywise.operators.splitting import get_training_rows
from staywise.plans import inputs
from staywise.plans.scoring import quarantine_snapshots, score_feed
from staywise.settings import DEFAULT_SETTINGS, Settings
from staywise.sources.storage import Store, checkpoint_table


def logistic_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit an L2-regularised logistic regression to predict retention; return its coefficients."""
    training_set = _build_training_set(inputs.read_encoded(spark, data_dir))
    return _build_coefficient_table(
        logistic.fit(training_set, logistic.LogisticSettings(C=c)), training_set, c
    )


def linear_svm_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit a linear SVM and return its coefficients and the test Gini of its margins."""
    encoded_df = inputs.read_encoded(spark, data_dir)
    training_set = _build_training_set(encoded_df)
    model = svm.fit(training_set, svm.SvmSettings(C=c))
    test_df = encoded_df.filter(F.col(SPLIT_COL) == TEST).select(
        LABEL_COL, model.score().alias("score")
    )
    test_gini = F.lit(metrics.gini(checkpoint_table(test_df), by=[]).first().gini).cast(
        "double"
    )
    return _build_coefficient_table(model, training_set, c).withColumn(
        "test_gini", test_gini
    )


def kernel_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the margin of an approximate RBF-kernel SVM."""
    return _fit_and_score(spark, data_dir, "KernelSVM", {})


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with a class-balanced logistic regression."""
    return _fit_and_score(spark, data_dir, "Logistic", {"class_weight": "balanced"})


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with a class-balanced random forest."""
    return _fit_and_score(spark, data_dir, "RF", {})


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with regularised gradient-boosted trees."""
    return _fit_and_score(spark, data_dir, "XGB", {})


def train_save_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an encoder and a logistic model, then reload them and score the feed."""
    output_store = Store.for_output(spark, out_dir)
    release_store = output_store.folder(f"{DEFAULT_SETTINGS.version}_Logistic_release")
    Release.fit(inputs.read_training_rows(spark, data_dir), ["Logistic"]).save(
        release_store
    )
    feed_df = Store(spark, data_dir).read("account_feed")
    return score_feed(output_store, feed_df, Release.load(release_store, ["Logistic"]))


def screened_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_type: str = "Logistic",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save an end-to-end ``PipelineModel``, then reload it and score the feed.

    The pipeline covers cleaning, encoding, feature selection and classification. Feature selection
    uses the random forest configured in ``settings`` (10,000 trees by default). Any Spark
    application that can import this package can load the saved pipeline and apply it to raw rows.
    Snapshots with a malformed ``totalcharges``, which the cleaning stage drops, are quarantined.
    """
    feature_selector = ml.FeatureScreen(
        settings.screening_forest, settings.trivial_beyond
    )
    stages = [ml.FeatureEncoder(), feature_selector, ml.ChurnClassifier(model_type)]
    pipeline_model = Pipeline(stages=stages).fit(
        inputs.read_training_rows(spark, data_dir)
    )
    output_store = Store.for_output(spark, out_dir)
    model_path = output_store.folder(f"{settings.version}_{model_type}_stages").root
    PipelineModel(
        [ml.AccountCleaner(), *pipeline_model.stages]
    ).write().overwrite().save(model_path)

    feed_df = Store(spark, data_dir).read("account_feed")
    quarantine_snapshots(output_store, feed_df)
    scored_df = PipelineModel.load(model_path).transform(feed_df)
    score_col = families.family(model_type).score_column
    return inputs.deduplicate_snapshots(
        scored_df.select(SNAPSHOT_COL, KEY_COL, score_col)
    )


def _build_training_set(encoded_df: DataFrame) -> TrainingSet:
    return TrainingSet.of(get_training_rows(encoded_df), get_feature_names(encoded_df))


def _fit_and_score(
    spark: SparkSession, data_dir: str, model_type: str, params: Mapping[str, Any]
) -> DataFrame:
    encoded_df = inputs.read_encoded(spark, data_dir)
    model = families.fit_model(_build_training_set(encoded_df), model_type, params)
    return families.with_scores(encoded_df, {model_type: model}).drop(*model.features)


def _build_coefficient_table(
    model: LinearModel, training_set: TrainingSet, c: float
) -> DataFrame:
    n_rows = F.lit(training_set.size()).cast("bigint")
    objective = F.lit(model.objective(training_set.rows, c))
    return model.to_table(training_set.rows.sparkSession).withColumns(
        {"n": n_rows, "objective": objective}
    )
