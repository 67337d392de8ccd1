"""Segment analysis: churn rates and model performance by category value and by decile."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.columns import KEY_COL, LABEL_COL, STAYED, get_feature_names
from staywise.functions.logic import all_not_null
from staywise.functions.numbers import percent, round_half_even
from staywise.operators import metrics
from staywise.operators.encoding import count_by_category
from staywise.operators.importance import align_to_features
from staywise.operators.joins import join_lookup
from staywise.operators.ranking import (
    sample_column_value,
    compute_bucket_edges,
    quantile_bins,
    with_global_row_number,
)
from staywise.operators.reshaping import unpivot_categorical
from staywise.operators.splitting import get_training_rows
from staywise.sources.storage import checkpoint_table


def churn_by_category(train_df: DataFrame) -> DataFrame:
    """Compute the row count, churner count and churn rate (to one decimal) per category value."""
    return _category_rates(count_by_category(train_df))


def churn_by_decile(split_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the training row count and churn rate per feature and decile, with edges from all rows."""
    deciles = [
        decile.alias(name)
        for name, decile in _decile_columns(split_df, features).items()
    ]
    return _decile_rates(
        count_by_category(get_training_rows(split_df).select(LABEL_COL, *deciles))
    )


def churn_by_segment(
    split_df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`churn_by_category` and :func:`churn_by_decile` from one shared counting scan."""
    train_df = get_training_rows(split_df).withColumns(
        _decile_columns(split_df, features)
    )
    counts_df = checkpoint_table(count_by_category(train_df))
    is_decile = F.col("feature").isin(list(features))
    return _category_rates(counts_df.filter(~is_decile)), _decile_rates(
        counts_df.filter(is_decile)
    )


def pivot_decile_rates(
    decile_rates_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Pivot the result of :func:`churn_by_decile` to one churn rate column per feature."""
    wide_df = (
        decile_rates_df.groupBy("decile")
        .pivot("feature", list(features))
        .max("churn_rate_pct")
    )
    return wide_df.orderBy("decile")


def build_category_report(
    category_rates_df: DataFrame, importance_df: DataFrame
) -> DataFrame:
    """Rank the category rates of the features in ``importance_df`` by importance, then churn rate."""
    rates_df = category_rates_df.join(
        F.broadcast(importance_df.select("feature", "importance")), "feature"
    )
    order_cols = [F.desc("importance"), F.desc("churn_rate_pct"), "feature", "category"]
    return with_global_row_number(rates_df.drop("n_left"), order_cols)


def build_decile_report(
    decile_rates_df: DataFrame, importance_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Number the decile rates in feature order and add importance, which is null for pruned features."""
    aligned_df = align_to_features(
        importance_df.select("feature", "importance"), features
    )
    # The unpartitioned window is safe: there are at most ten rows per feature.
    position = F.row_number().over(Window.orderBy("slot", "decile")).cast("bigint")
    rates_df = decile_rates_df.join(F.broadcast(aligned_df), "feature")
    return rates_df.withColumn("position", position).drop("slot")


def with_account_features(scores_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Left join the features of valid accounts on the customer key and add a ``matched`` flag."""
    features = get_feature_names(accounts_df)
    lookup_df = accounts_df.select(KEY_COL, F.lit(True).alias("matched"), *features)
    matched = F.col("matched").isNotNull().alias("matched")
    return join_lookup(scores_df, lookup_df, KEY_COL).select(
        *scores_df.columns, matched, *features
    )


def gini_by_segment(
    scored_df: DataFrame, score_columns: Mapping[str, str]
) -> DataFrame:
    """Compute each model's Gini per category value from a DataFrame of features and scores."""
    scored_df = checkpoint_table(scored_df)
    edges = compute_bucket_edges(
        scored_df, sample_column_value(list(score_columns.values()))
    )
    segments_df = unpivot_categorical(
        scored_df, keep=[LABEL_COL, *score_columns.values()]
    )
    scores_df = metrics.stack_scores(
        segments_df, score_columns, keep=["feature", "category"]
    )
    by = ["model_type", "feature", "category"]
    gini_df = metrics.gini(scores_df.filter(metrics.has_label_and_score()), by, edges)
    return gini_df.select(*by, "n", "n_left", "gini")


def predicted_churn_by_segment(
    scored_df: DataFrame, score_columns: Mapping[str, str]
) -> DataFrame:
    """Compute the actual churn rate and each model's predicted rate per category value."""
    predicted_rates = (
        metrics.predicted_churn_pct(name).alias(f"{model_type.lower()}_pct")
        for model_type, name in score_columns.items()
    )
    return (
        unpivot_categorical(scored_df, keep=[LABEL_COL, *score_columns.values()])
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n"),
            metrics.churn_rate_pct().alias("actual_pct"),
            *predicted_rates,
        )
    )


def build_call_list(
    scored_df: DataFrame, group_col: str, score_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` active customers with the lowest retention probability in each group.

    Spark applies the per-group limit within each task before the shuffle, so a skewed group
    shuffles no more rows than a small one.
    """
    active_df = scored_df.filter(
        (F.col(LABEL_COL) == STAYED) & all_not_null([group_col, score_col])
    )
    position = F.row_number().over(
        Window.partitionBy(group_col).orderBy(score_col, KEY_COL)
    )
    return active_df.select(
        group_col,
        position.alias("position"),
        KEY_COL,
        (1 - F.col(score_col)).alias("leave_probability"),
    ).filter(F.col("position") <= top_n)


def _decile_columns(split_df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return each feature's one-based decile as a string, so it can be counted as a category."""
    bins = quantile_bins(split_df, features, 10) if features else {}
    return {name: (bin_index + 1).cast("string") for name, bin_index in bins.items()}


def _category_rates(counts_df: DataFrame) -> DataFrame:
    rate = round_half_even((1 - F.col("code")) * 100, 1)
    return counts_df.withColumn("churn_rate_pct", rate).drop("code")


def _decile_rates(counts_df: DataFrame) -> DataFrame:
    rate = percent(F.col("n_left"), F.col("n")).alias("churn_rate_pct")
    return counts_df.select(
        "feature", F.col("category").cast("int").alias("decile"), "n", rate
    )
