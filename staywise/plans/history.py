"""Jobs that analyse past scoring runs (``score_log``) and tuning searches (``search_folds``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import (
    CATEGORICAL,
    KEY_COL,
    LABEL_COL,
    SCORE_COLUMNS,
    SPLIT_COL,
    TEST,
    get_feature_names,
)
from staywise.functions.numbers import nan_as_null
from staywise.operators import metrics, segments, sketches, standings
from staywise.operators.splitting import get_training_rows
from staywise.plans import inputs
from staywise.sources.storage import (
    Store,
    checkpoint_table,
    create_small_df,
    stage_as_parquet,
)


def gini_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact Gini coefficient over the entire score log."""
    gini_df = _compute_logged_ginis(spark, data_dir, by=[]).drop("n_rows")
    model_types_df = create_small_df(spark, zip(SCORE_COLUMNS), "model_type string")
    return model_types_df.join(gini_df, "model_type", "left").fillna(
        {"n": 0, "n_left": 0}
    )


def gini_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's training and test Gini for every scoring run."""
    gini_exprs = (
        F.max(F.when(F.col("model_type") == model_type, F.col("gini"))).alias(
            f"gini_{model_type.lower()}"
        )
        for model_type in SCORE_COLUMNS
    )
    grouped = _compute_logged_ginis(spark, data_dir, ["run_id", SPLIT_COL]).groupBy(
        "run_id", SPLIT_COL
    )
    return grouped.agg(F.max("n_rows").alias("n_rows"), *gini_exprs)


def approx_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's training and test Gini to within 0.002, without shuffling the log."""
    return sketches.approx_gini(
        _read_logged_scores(spark, data_dir), [SPLIT_COL, "model_type"]
    )


def leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each run's models by test Gini for model selection and write the ranking as CSV."""
    leaderboard_df = standings.leaderboard(
        _compute_logged_ginis(spark, data_dir, ["run_id", SPLIT_COL]), by=["run_id"]
    )
    leaderboard_df = checkpoint_table(leaderboard_df.drop("n_train", "n_test"))
    Store.for_output(spark, out_dir).write_csv("leaderboard", leaderboard_df)
    return leaderboard_df


def training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's training accuracy for every scoring run."""
    train_df = get_training_rows(_read_logged_scores(spark, data_dir))
    return metrics.accuracy(train_df, ["run_id", "model_type"])


def precision_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and related metrics for each model and split."""
    return metrics.precision_and_recall(
        _read_logged_scores(spark, data_dir), [SPLIT_COL, "model_type"]
    )


def gains_curve(
    spark: SparkSession, data_dir: str, model_type: str = "Logistic"
) -> DataFrame:
    """Compute the full-resolution cumulative gains curve for churners, lowest scores first."""
    scores_df = _read_logged_scores(spark, data_dir, [model_type])
    return metrics.gains_curve(scores_df, ["model_type"]).drop("model_type")


def gains_curve_reversed(
    spark: SparkSession, data_dir: str, model_type: str = "XGB"
) -> DataFrame:
    """Compute each run's gains curve for retained customers, i.e. a campaign's false positives."""
    scores_df = _read_logged_scores(spark, data_dir, [model_type])
    return metrics.gains_curve(scores_df, ["run_id"], reverse_outcome=True)


def gains_all_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the gains curves of all models as one table, with scores rounded to three decimals."""
    score_log_df = Store(spark, data_dir).read("score_log")
    curves_df = checkpoint_table(
        metrics.build_gains_report(score_log_df, SCORE_COLUMNS.values())
    )
    Store.for_output(spark, out_dir).write_summary("gains_curves", curves_df)
    return curves_df


def approx_gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's gains curve in 1% steps of customers contacted, for campaign sizing."""
    return sketches.approx_gains_curve(
        _read_logged_scores(spark, data_dir), ["model_type"]
    )


def churn_by_score_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn rates by exact score decile for each model."""
    return metrics.calibration_by_decile(
        Store(spark, data_dir).read("score_log"), SCORE_COLUMNS
    )


def join_scores_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the logged scores to each customer's unencoded feature values."""
    accounts_df = stage_as_parquet(inputs.read_valid_accounts(spark, data_dir))
    return segments.with_account_features(
        _read_log_without_nan(spark, data_dir), accounts_df
    )


def gini_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test Gini by customer segment to show where it underperforms."""
    accounts_df = inputs.read_valid_accounts(spark, data_dir)
    accounts_df = stage_as_parquet(
        accounts_df.select(KEY_COL, *get_feature_names(accounts_df, CATEGORICAL))
    )
    test_df = _read_log_without_nan(spark, data_dir).filter(F.col(SPLIT_COL) == TEST)
    matched_df = segments.with_account_features(test_df, accounts_df).filter("matched")
    return segments.gini_by_segment(
        matched_df.drop("run_id", KEY_COL, SPLIT_COL, "matched"), SCORE_COLUMNS
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold AUC mean, standard deviation and rank of candidates that finished all folds.

    Unfinished candidates are included with nulls in those columns.
    """
    return standings.rank_candidates(Store(spark, data_dir).read("search_folds"))


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best hyperparameters of each logged search by mean cross-validation AUC."""
    return standings.best_candidates(Store(spark, data_dir).read("search_folds"))


def _read_logged_scores(
    spark: SparkSession,
    data_dir: str,
    model_types: Sequence[str] = tuple(SCORE_COLUMNS),
) -> DataFrame:
    score_cols = {model_type: SCORE_COLUMNS[model_type] for model_type in model_types}
    score_log_df = Store(spark, data_dir).read("score_log")
    return metrics.stack_scores(score_log_df, score_cols, keep=["run_id", SPLIT_COL])


def _compute_logged_ginis(
    spark: SparkSession, data_dir: str, by: Sequence[str]
) -> DataFrame:
    return metrics.gini_by_model(
        Store(spark, data_dir).read("score_log"), SCORE_COLUMNS, by
    )


def _read_log_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    score_exprs = (
        nan_as_null(F.col(name)).alias(name) for name in SCORE_COLUMNS.values()
    )
    return (
        Store(spark, data_dir)
        .read("score_log")
        .select("run_id", KEY_COL, SPLIT_COL, LABEL_COL, *score_exprs)
    )
