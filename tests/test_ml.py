"""Tests for the custom ``pyspark.ml`` stages and their interoperability with MLlib."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator

from staywise import ml
from staywise.models import families
from staywise.plans import fitting
from staywise.sources.storage import Store
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return Store(spark, small_dir).read("accounts")


@pytest.fixture(scope="module")
def vectors(raw):
    stages = [ml.AccountCleaner(), ml.FeatureEncoder(), ml.InputVector()]
    return (
        Pipeline(stages=stages)
        .fit(raw)
        .transform(raw)
        .filter("churn IS NOT NULL")
        .cache()
    )


def test_pipeline_scores_are_unchanged_after_in_place_overwrite(
    spark, raw, small_dir, tmp_path
):
    selector = ml.FeatureScreen({"n_estimators": 30}, threshold=0.9)
    classifier = ml.ChurnClassifier("RF", {"n_estimators": 10})
    stages = [ml.AccountCleaner(), ml.FeatureEncoder(), selector, classifier]
    pipeline_model = Pipeline(stages=stages).fit(raw)
    pipeline_model.save(str(tmp_path / "stages"))
    PipelineModel.load(str(tmp_path / "stages")).write().overwrite().save(
        str(tmp_path / "stages")
    )

    feed_df = Store(spark, small_dir).read("account_feed")
    before_df, after_df = (
        model.transform(feed_df).select("snapshot_id", "inputs.*", "prob_rf")
        for model in (pipeline_model, PipelineModel.load(str(tmp_path / "stages")))
    )
    assert_same_rows(after_df, before_df)
    assert "contract" in after_df.columns and "cycle_days" not in after_df.columns


def test_screening_job_requests_full_size_forest(spark, small_dir, monkeypatch):
    def fake_fit_model(_, model_type, params):
        raise InterruptedError(f"{model_type} with {params['n_estimators']} trees")

    monkeypatch.setattr(families, "fit_model", fake_fit_model)
    with pytest.raises(InterruptedError, match="RF with 10000 trees"):
        fitting.screened_model_scores(spark, small_dir)


def test_mllib_classifier_accepts_feature_vectors(vectors):
    assert LogisticRegression(labelCol="churn").fit(vectors).summary.areaUnderROC > 0.75


def test_mllib_cross_validator_tunes_churn_classifier(vectors):
    classifier = ml.ChurnClassifier("Logistic")
    cv_model = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=[
            {classifier.settings: {"max_iter": max_iter}} for max_iter in (0, 9)
        ],
        evaluator=BinaryClassificationEvaluator(
            rawPredictionCol="prob_logistic", labelCol="churn"
        ),
        numFolds=2,
        seed=0,
    ).fit(vectors)
    untrained_auc, trained_auc = cv_model.avgMetrics
    assert untrained_auc == 0.5 and trained_auc > 0.75
