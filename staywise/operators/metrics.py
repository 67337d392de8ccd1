"""Exact classification metrics for how well scores separate retained and churned customers.

Metrics take a long-format DataFrame with ``score`` and ``churn`` columns and evaluate all ``by``
groups at once. A row is valid if it has a label and its score is neither null nor NaN.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.columns import LABEL_COL, LEFT, STAYED
from staywise.functions.numbers import nan_as_null, percent, round_half_even
from staywise.operators.ranking import (
    BUCKET,
    sample_column_value,
    compute_bucket_edges,
    quantile_bins,
    cumulative_window,
    with_running_totals,
    with_bucket,
)
from staywise.operators.reshaping import stack

_PUBLISHED_DIGITS = 3


def stack_scores(
    scored_df: DataFrame, score_cols: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot per-model score columns into rows of ``model_type`` and ``score``."""
    aliased_cols = [
        F.col(name).alias(model_type) for model_type, name in score_cols.items()
    ]
    return stack(
        scored_df, aliased_cols, "model_type", "score", keep=[*keep, LABEL_COL]
    )


def has_label_and_score() -> Column:
    """Return a predicate for valid rows: a non-null label and a non-null, non-NaN score."""
    return F.col(LABEL_COL).isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")


def gini(
    scores_df: DataFrame, by: Sequence[str], edges: Sequence[float] | None = None
) -> DataFrame:
    """Compute ``gini`` and ``auc`` per group, with ``n_rows``, valid row count ``n`` and ``n_left``.

    Over all (retained, churned) pairs, Gini is the fraction that are concordant (the retained
    customer scores higher) minus the fraction that are discordant. It is null if a class is absent.
    Pairs are counted with cumulative sums over the distinct scores, first within buckets and then
    across them. To save a scan, pass ``edges`` from :func:`compute_bucket_edges` on a smaller
    DataFrame with the same scores.
    """
    if edges is None:
        edges = compute_bucket_edges(scores_df, "score")
    bucketed_df = with_bucket(aggregate_tied_scores(scores_df, by), "score", edges)
    return gini_from_score_ranges(
        merge_score_ranges(bucketed_df, [BUCKET, *by], "score"), by, BUCKET
    )


def gini_by_model(
    scored_df: DataFrame, score_cols: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute :func:`gini` per group and ``model_type``, given one score column per model type."""
    edges = (
        compute_bucket_edges(scored_df, sample_column_value(list(score_cols.values())))
        if score_cols
        else []
    )
    return gini(
        stack_scores(scored_df, score_cols, keep=by), [*by, "model_type"], edges
    )


def aggregate_tied_scores(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate rows into one score range per group and distinct score.

    ``points`` counts 2 for each concordant (retained, churned) pair and 1 for each tied pair.
    """
    is_valid = F.col("score").isNotNull()
    counts_df = (
        scores_df.withColumn("score", F.when(has_label_and_score(), F.col("score")))
        .groupBy(*by, "score")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_valid & (F.col(LABEL_COL) == LEFT)).alias("n_left"),
            F.count_if(is_valid & (F.col(LABEL_COL) == STAYED)).alias("n_stayed"),
        )
    )
    return counts_df.withColumn("points", _pair_count())


def merge_score_ranges(
    ranges_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's score ranges into one.

    A retained customer forms a concordant pair with every churned customer in a lower range.
    """
    n_churned_below = F.sum("n_left").over(cumulative_window(by, order_col)) - F.col(
        "n_left"
    )
    ranges_df = ranges_df.withColumn(
        "points", F.col("points") + 2.0 * F.col("n_stayed") * n_churned_below
    )
    totals = (
        F.sum(name).alias(name) for name in ("n_rows", "n_left", "n_stayed", "points")
    )
    return ranges_df.groupBy(*by).agg(*totals)


def gini_from_score_ranges(
    ranges_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Compute the output of :func:`gini` from a bounded number of score ranges per group."""
    return merge_score_ranges(ranges_df, by, order_col).select(
        *by,
        "n_rows",
        (F.col("n_left") + F.col("n_stayed")).alias("n"),
        "n_left",
        F.try_divide("points", 2 * _pair_count()).alias("auc"),
        F.try_divide(F.col("points") - _pair_count(), _pair_count()).alias("gini"),
    )


def accuracy(
    scores_df: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute unweighted accuracy over valid rows. Scores at or below ``threshold`` predict churn."""
    is_correct = (F.col("score") > threshold) == (F.col(LABEL_COL) == STAYED)
    counts_df = (
        scores_df.filter(has_label_and_score())
        .groupBy(*by)
        .agg(F.count("*").alias("n"), F.count_if(is_correct).alias("n_correct"))
    )
    return counts_df.withColumn("accuracy", F.try_divide("n_correct", "n"))


def precision_and_recall(
    scores_df: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute precision, recall, F1, balanced accuracy and exact average precision for each class.

    A score above ``threshold`` predicts retention. Average precision ranks by descending score for
    the retained class and ascending score for the churned class, with ties grouped together.
    Division by zero yields null.
    """
    histogram_df = score_histogram(scores_df, by)
    edges = compute_bucket_edges(scores_df, "score")
    n_retained = F.expr("record - bad")
    above_threshold = F.col("score") > threshold
    retained_precision = F.expr(
        "1 - (total_bad - cum_bad + bad) / (total_record - cum_record + record)"
    )

    def build_class_metrics(
        label: int, n_positive: Column, is_predicted: Column, precision: Column
    ) -> Column:
        return F.struct(
            F.lit(label).alias("positive_class"),
            F.sum("record").alias("n"),
            F.sum(n_positive).alias("n_positive"),
            F.sum(F.when(is_predicted, F.col("record")).otherwise(0)).alias(
                "n_predicted"
            ),
            F.sum(F.when(is_predicted, n_positive).otherwise(0)).alias("hits"),
            F.try_divide(F.sum(n_positive * precision), F.sum(n_positive)).alias(
                "average_precision"
            ),
        )

    class_metrics = F.array(
        build_class_metrics(
            LEFT, F.col("bad"), ~above_threshold, F.expr("cum_bad / cum_record")
        ),
        build_class_metrics(STAYED, n_retained, above_threshold, retained_precision),
    )
    cumulative_df = with_running_totals(
        histogram_df, by, "score", ["record", "bad"], edges
    )
    recall_exprs = (
        f"try_divide(classes[{i}].hits, classes[{i}].n_positive)" for i in (0, 1)
    )
    per_class_df = (
        cumulative_df.groupBy(*by)
        .agg(class_metrics.alias("classes"))
        .select("*", F.inline("classes"))
    )
    return per_class_df.selectExpr(
        *by,
        "positive_class",
        "n",
        "n_positive",
        "n_predicted",
        "try_divide(hits, n_predicted) AS precision_score",
        "try_divide(hits, n_positive) AS recall_score",
        "try_divide(2 * hits, n_predicted + n_positive) AS f1_score",
        f"({' + '.join(recall_exprs)}) / 2 AS balanced_accuracy",
        "average_precision",
    )


def score_histogram(
    scores_df: DataFrame,
    by: Sequence[str],
    digits: int = 0,
    reverse_outcome: bool = False,
) -> DataFrame:
    """Count valid rows (``record``) and churned rows (``bad``) per group and distinct score.

    Scores are rounded only if ``digits`` is positive. With ``reverse_outcome``, ``bad`` counts
    retained rows instead.
    """
    score = round_half_even(F.col("score"), digits) if digits > 0 else F.col("score")
    is_bad = F.col(LABEL_COL) == (STAYED if reverse_outcome else LEFT)
    return (
        scores_df.filter(has_label_and_score())
        .groupBy(*by, score.alias("score"))
        .agg(F.count("*").alias("record"), F.count_if(is_bad).alias("bad"))
    )


def gains_curve(
    scores_df: DataFrame,
    by: Sequence[str],
    digits: int = 0,
    reverse_outcome: bool = False,
) -> DataFrame:
    """Compute cumulative gains: percent of churn captured vs. percent of rows, by ascending score."""
    histogram_df = score_histogram(scores_df, by, digits, reverse_outcome)
    return accumulate_gains(histogram_df, by, compute_bucket_edges(scores_df, "score"))


def build_histogram_report(
    scored_df: DataFrame, score_cols: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build a :func:`score_histogram` to three decimals per score column, keyed by ``pred_col``."""
    scores_df = stack(
        scored_df, list(score_cols), "pred_col", "score", keep=[*by, LABEL_COL]
    )
    return score_histogram(scores_df, ["pred_col", *by], _PUBLISHED_DIGITS)


def build_gains_report(scored_df: DataFrame, score_cols: Iterable[str]) -> DataFrame:
    """Build a gains curve of at most 1,001 points for each probability column."""
    return accumulate_gains(
        build_histogram_report(scored_df, score_cols), ["pred_col"], edges=None
    )


def accumulate_gains(
    histogram_df: DataFrame, by: Sequence[str], edges: Sequence[float] | None
) -> DataFrame:
    """Add ``cum_bad_pct`` and ``cum_total_pct`` to a :func:`score_histogram`."""
    cum_bad_pct = F.coalesce(percent(F.col("cum_bad"), F.col("total_bad")), F.lit(0.0))
    return with_running_totals(
        histogram_df, by, "score", ["record", "bad"], edges
    ).select(
        *histogram_df.columns,
        cum_bad_pct.alias("cum_bad_pct"),
        percent(F.col("cum_record"), F.col("total_record")).alias("cum_total_pct"),
    )


def calibration_by_decile(
    scored_df: DataFrame, score_cols: Mapping[str, str]
) -> DataFrame:
    """Compare actual and predicted churn rates in each exact score decile, per model."""
    labelled_df = scored_df.filter(F.col(LABEL_COL).isNotNull()).select(
        LABEL_COL,
        *(nan_as_null(F.col(name)).alias(name) for name in score_cols.values()),
    )
    bins = quantile_bins(labelled_df, list(score_cols.values()), 10)
    decile_structs = [
        F.struct(F.col(name).alias("score"), (bins[name] + 1).alias("decile")).alias(
            model_type
        )
        for model_type, name in score_cols.items()
    ]
    return (
        stack(labelled_df, decile_structs, "model_type", "placed", keep=[LABEL_COL])
        .select("model_type", LABEL_COL, "placed.*")
        .filter(has_label_and_score())
        .groupBy("model_type", "decile")
        .agg(
            F.count("*").alias("n"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            churn_rate_pct().alias("churn_rate_pct"),
            predicted_churn_pct("score").alias("predicted_churn_pct"),
        )
    )


def churn_rate_pct() -> Column:
    """Return an aggregate expression for the percentage of labelled rows that churned."""
    return percent(F.count_if(F.col(LABEL_COL) == LEFT), F.count(LABEL_COL))


def predicted_churn_pct(score_col: str) -> Column:
    """Return an aggregate expression for expected churn percentage, given retention probabilities."""
    return (1 - F.avg(score_col)) * 100


def _pair_count() -> Column:
    """Count (retained, churned) pairs as a double, since billions of each would overflow a bigint."""
    return F.col("n_stayed").cast("double") * F.col("n_left")
