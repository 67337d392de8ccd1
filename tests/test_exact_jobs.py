"""Tests that every job with an exact result matches its reference SQL."""

from functools import partial

import pytest

from staywise.plans import (
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    selection,
    selection_sql,
)
from staywise.streaming import jobs as streams
from staywise.streaming import jobs_sql as streams_sql
from tests import awkward
from tests.support import assert_same_rows, get_physical_plan, run_sql, run_concurrently

REFERENCE_SQL = {
    loading.load_account_exports: loading_sql.LOADED_EXPORTS,
    loading.export_rejects: loading_sql.REJECTED_LINES,
    loading.infer_export_schema: loading_sql.INFERRED_SCHEMA,
    loading.clean_accounts: loading_sql.CLEANED_ACCOUNTS,
    loading.validate_accounts: loading_sql.FAILING_ROW_COUNTS,
    preparation.stratified_split: preparation_sql.SPLIT,
    preparation.stratified_folds: preparation_sql.FOLDS,
    preparation.balanced_weights: preparation_sql.BALANCED_WEIGHTS,
    preparation.target_encode_fit: preparation_sql.TARGET_CODES,
    preparation.fold_target_codes: preparation_sql.OUT_OF_FOLD_CODES,
    preparation.standardize_fit: preparation_sql.SCALER,
    preparation.prepare_features: preparation_sql.ENCODED_ACCOUNTS,
    preparation.prepare_features_from_exports: preparation_sql.ENCODED_EXPORTS,
    preparation.resume_from_saved_stages: preparation_sql.ENCODED_ACCOUNTS,
    preparation.transform_later_batch: preparation_sql.ENCODED_SNAPSHOTS,
    profiling.null_audit: profiling_sql.NULL_COUNTS,
    profiling.feature_profile: profiling_sql.PROFILE,
    profiling.abs_correlation: profiling_sql.ABSOLUTE_CORRELATIONS,
    profiling.single_feature_gini: profiling_sql.GINI_BY_FEATURE,
    profiling.quantile_bins: profiling_sql.QUANTILE_BINS,
    profiling.churn_by_category: profiling_sql.CHURN_BY_CATEGORY,
    profiling.churn_by_decile: profiling_sql.CHURN_BY_DECILE,
    selection.saved_forest_importance: selection_sql.RANKED_IMPORTANCE,
    selection.prune_trivial_features: selection_sql.PRUNED_VALUES,
    scoring.assemble_saved_features: scoring_sql.INPUT_VECTORS,
    scoring.unseen_categories: scoring_sql.UNSEEN_CATEGORIES,
    scoring.score_all_models: scoring_sql.SCORED_ACCOUNTS,
    scoring.score_new_accounts: scoring_sql.SCORED_SNAPSHOTS,
    scoring.upsert_current_scores: scoring_sql.CURRENT_SCORES,
    scoring.retention_call_list: scoring_sql.CALL_LISTS,
    evaluation.evaluate_models: evaluation_sql.RELEASE_GINIS,
    evaluation.churn_rate_summary: evaluation_sql.CHURN_RATE_SUMMARY,
    evaluation.predicted_churn_by_segment: evaluation_sql.PREDICTED_CHURN_BY_SEGMENT,
    evaluation.boosting_round_gini: evaluation_sql.GINI_BY_BOOSTED_TREE,
    evaluation.saved_codes_against_current: evaluation_sql.CODE_SHIFTS,
    history.gini_by_model: history_sql.GINI_BY_MODEL,
    history.gini_by_split: history_sql.GINI_BY_SPLIT,
    history.leaderboard: history_sql.LEADERBOARDS,
    history.training_accuracy: history_sql.TRAINING_ACCURACY,
    history.precision_recall_report: history_sql.PRECISION_AND_RECALL,
    history.gains_curve: history_sql.LOGISTIC_GAINS,
    history.gains_curve_reversed: history_sql.REVERSED_GAINS_BY_RUN,
    history.gains_all_models: history_sql.ROUNDED_GAINS,
    history.churn_by_score_decile: history_sql.CHURN_BY_SCORE_DECILE,
    history.join_scores_raw: history_sql.SCORES_WITH_FEATURES,
    history.gini_by_segment: history_sql.GINI_BY_SEGMENT,
    history.rank_candidates: history_sql.RANKED_CANDIDATES,
    history.best_candidate: history_sql.BEST_CANDIDATES,
    streams.stream_load_exports: streams_sql.FILE_RECEIPTS,
    streams.stream_score_feed: scoring_sql.SCORED_SNAPSHOTS,
    streams.stream_current_scores: scoring_sql.LATEST_SNAPSHOT_SCORES,
    streams.stream_category_rates: streams_sql.CATEGORY_RATES,
    streams.stream_daily_feed_profile: streams_sql.DAILY_INPUT_PROFILE,
    streams.stream_gains_curves: streams_sql.GAINS_BY_SPLIT,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module", params=["awkward", "empty"])
def data_dir(request, awkward_dir, tmp_path_factory):
    if request.param == "awkward":
        return awkward_dir
    tables = awkward.make_tables()
    release_only_tables = {
        name: rows if name.startswith("saved") else [] for name, rows in tables.items()
    }
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), release_only_tables, parts=1
    )


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    def collect_rows_and_plan(job):
        result_df = job(spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    return run_concurrently(
        {job: partial(collect_rows_and_plan, job) for job in REFERENCE_SQL}
    )


@parametrize_jobs
def test_job_matches_reference_sql(job, outcomes, data_dir):
    actual, _ = outcomes[job].result()
    assert_same_rows(actual, run_sql(REFERENCE_SQL[job], data_dir))


@parametrize_jobs
def test_job_plan_has_no_cross_join_or_row_at_a_time_udf(job, outcomes):
    _, plan = outcomes[job].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
