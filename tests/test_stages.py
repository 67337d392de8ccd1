"""Tests for the modelling stages on a custom schema, and for their stale-output checks."""

import pytest

from staywise.models import families
from staywise.models.release import Release
from staywise.operators import cleaning
from staywise.plans import stages
from staywise.settings import Settings
from staywise.sources.storage import Store, UnfinishedTableError
from tests import planted

SETTINGS = Settings(
    n_folds=2,
    model_types=["SVM"],
    screening_forest={"n_estimators": 20},
    decile_features=[],
)


@pytest.fixture(scope="module")
def only_text(spark):
    string_exprs = (
        "string(round(strong)) AS feature",
        "string(code) AS category",
        "'x' AS value",
    )
    return planted.make_encoded_df(spark).selectExpr(
        "customerid", "churn", *string_exprs
    )


@pytest.fixture(scope="module")
def run(spark, only_text, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("run")))
    store.write("cleaned", only_text)
    return store, stages.run_from("encode", store, SETTINGS).collect()


def test_stages_accept_any_table_with_key_and_label(run, only_text):
    store, summary = run
    assert {row.train_test: row.n_scored for row in summary} == {
        "train": 1_200,
        "test": 300,
    }
    assert min(row.gini for row in summary) > 0.4
    scored_df = Release.load(store.folder("release")).score(only_text.drop("value"))
    assert scored_df.filter("margin_svm IS NOT NULL").count() == 1_500


def test_failed_stage_cannot_be_skipped_and_run_resumes_from_it(run, monkeypatch):
    store, summary = run

    def simulate_failure(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(families, "save_model", simulate_failure)
        stages.run_from("refit", store, SETTINGS)
    with pytest.raises(
        UnfinishedTableError, match="refit was begun but never completed"
    ):
        stages.run_from("evaluate", store, SETTINGS)

    monkeypatch.setitem(stages.MODELLING_STAGES, "search", simulate_failure)
    assert sorted(stages.resume(store, SETTINGS).collect()) == sorted(summary)


def test_stale_stages_cannot_be_skipped_and_resume_reruns_them(run, only_text):
    store, _ = run
    store.write("cleaned", only_text.limit(500))
    with pytest.raises(
        UnfinishedTableError, match="encode has not run on its present input"
    ):
        stages.run_from("evaluate", store, SETTINGS)
    stages.encode(store, SETTINGS)
    with pytest.raises(
        UnfinishedTableError, match="select has not run on its present input"
    ):
        stages.run_from("refit", store, SETTINGS)
    summary = stages.resume(store, SETTINGS).collect()
    assert {row.train_test: row.n_rows for row in summary} == {
        "train": 400,
        "test": 100,
    }


def test_resume_cleans_newly_loaded_exports(spark, store, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        stages, "run_from", lambda name, *_: (name, store.read("cleaned").count())
    )
    exports_df = Store(spark, awkward_dir).read("account_exports")
    stages.load_exports(store, exports_df.limit(0))
    stages.clean(store)
    assert stages.resume(store) == ("encode", 0)
    loaded_df = stages.load_exports(store, exports_df)
    assert stages.resume(store) == (
        "encode",
        cleaning.clean_customers(loaded_df).count(),
    )


def test_evaluate_rejects_models_predating_latest_feature_selection(run):
    store, _ = run
    store.write_feature_list("kept_features", ["value"])
    with pytest.raises(ValueError, match="predate the last feature selection"):
        stages.evaluate(store, SETTINGS)


def test_missing_report_column_raises_before_fitting(store, only_text):
    store.write("cleaned", only_text)
    with pytest.raises(ValueError, match="required columns: monthlycharges"):
        stages.encode(store)
