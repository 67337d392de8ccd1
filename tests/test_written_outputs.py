"""Tests for the quarantine tables, feature lists and reports that jobs write."""

from functools import partial

import pandas as pd
import pytest

from staywise.columns import DECILE_FEATURES
from staywise.plans import (
    evaluation,
    evaluation_sql,
    fitting,
    history,
    history_sql,
    loading_sql,
    preparation,
    profiling_sql,
    scoring,
    selection,
    selection_sql,
)
from staywise.plans.inputs_sql import FEATURES, NUMBER_PATTERN, NUMERIC
from staywise.settings import Settings
from staywise.streaming import jobs as streams
from tests.support import read_report, run_sql, run_concurrently

SMALL_FOREST_KWARGS = {"settings": Settings(screening_forest={"n_estimators": 30})}
JOB_KWARGS = {
    preparation.prepare_features: {},
    preparation.standardize_fit: {},
    selection.select_features: SMALL_FOREST_KWARGS,
    fitting.screened_model_scores: SMALL_FOREST_KWARGS,
    scoring.score_new_accounts: {},
    streams.stream_score_feed: {},
    evaluation.evaluate_models: {},
    history.leaderboard: {},
    history.gains_all_models: {},
}

MALFORMED_PREDICATE = f"tenure IS DISTINCT FROM 0 AND NOT regexp_full_match(totalcharges, '{NUMBER_PATTERN}')"
SUMMARY_SQL = (
    f"SELECT * EXCLUDE (section, segment) FROM ({evaluation_sql.CHURN_RATE_SUMMARY})"
)
REPORT_SQL = {
    "prepare_features/reports/null_audit": profiling_sql.NULL_COUNTS,
    "prepare_features/reports/feature_profile": profiling_sql.PROFILE,
    "select_features/reports/abs_correlation": profiling_sql.ABSOLUTE_CORRELATIONS,
    "evaluate_models/reports/gini": evaluation_sql.RELEASE_GINIS,
    "evaluate_models/reports/churn_by_category": f"{SUMMARY_SQL} WHERE section = 'category'",
    "evaluate_models/reports/churn_by_decile": f"{SUMMARY_SQL} WHERE section = 'decile'",
    "evaluate_models/reports/numeric_importance": f"""
        SELECT feature, importance FROM unnest({list(DECILE_FEATURES)}) AS listed(feature)
        LEFT JOIN ({selection_sql.RANKED_IMPORTANCE}) USING (feature)""",
    "leaderboard/leaderboard": history_sql.LEADERBOARDS,
    "gains_all_models/gains_curves": history_sql.ROUNDED_GAINS,
}


@pytest.fixture(scope="module")
def out(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("written")
    job_calls = {
        job: partial(job, spark, awkward_dir, str(output_dir / job.__name__), **kwargs)
        for job, kwargs in JOB_KWARGS.items()
    }
    for future in run_concurrently(job_calls).values():
        future.result()
    return output_dir


def assert_matches_sql(actual, query, data_dir):
    """Assert that ``actual`` has the columns and rows of the query result, which must be non-empty."""
    expected = run_sql(query, data_dir).to_pandas()
    cols = sorted(expected, key=lambda name: expected[name].dtype == float)
    actual, expected = (
        df[cols].sort_values(cols, ignore_index=True) for df in (actual, expected)
    )
    assert len(expected) > 0
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


@pytest.mark.parametrize("report", REPORT_SQL)
def test_report_matches_reference_sql(out, awkward_dir, report):
    assert_matches_sql(
        read_report(out / f"{report}.csv"), REPORT_SQL[report], awkward_dir
    )


def test_rejected_accounts_are_quarantined(out, awkward_dir):
    malformed_df = pd.read_parquet(
        out / "prepare_features" / "malformed_totals.parquet"
    )
    query = f"SELECT customerid, totalcharges FROM accounts WHERE {MALFORMED_PREDICATE}"
    assert_matches_sql(malformed_df, query, awkward_dir)

    invalid_df = pd.read_parquet(out / "prepare_features" / "invalid_rows.parquet")
    query = f"""
        SELECT customerid, unnest([reason FOR copy IN range(n_rows)]) AS reason
        FROM ({loading_sql.FAILING_ROW_COUNTS}) WHERE reason NOT IN ('zero_tenure', 'bad_total')"""
    assert_matches_sql(invalid_df, query, awkward_dir)


@pytest.mark.parametrize(
    "job", ["score_new_accounts", "screened_model_scores", "stream_score_feed"]
)
def test_malformed_snapshots_are_quarantined(out, awkward_dir, job):
    query = f"SELECT DISTINCT snapshot_id, totalcharges FROM account_feed WHERE {MALFORMED_PREDICATE}"
    assert_matches_sql(
        pd.read_parquet(out / job / "malformed_snapshots.parquet"), query, awkward_dir
    )


def test_feature_lists_are_stored_in_order(out):
    def read_features(name):
        return (
            pd.read_parquet(out / f"{name}.parquet")
            .sort_values("slot")
            .feature.tolist()
        )

    importance_df = pd.read_parquet(
        out / "select_features" / "importance.parquet"
    ).set_index("feature")
    assert read_features("standardize_fit/numeric_features") == NUMERIC
    assert read_features("select_features/dropped_features") == [
        f for f in FEATURES if importance_df.trivial[f]
    ]
    assert "cycle_days" in read_features("select_features/dropped_features")
