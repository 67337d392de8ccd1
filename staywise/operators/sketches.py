"""Approximate statistics with error bounds, for tables too large to rank. No input rows are shuffled.

One scan builds quantile sketches. Where exact counts between the sketched edges are needed, a second
scan computes them. The number of edges is fixed per feature, or per model and split.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.columns import LABEL_COL, LEFT
from staywise.functions.numbers import percent
from staywise.operators import metrics
from staywise.operators.importance import align_to_features
from staywise.operators.ranking import (
    BUCKET,
    count_cuts_below,
    with_running_totals,
    with_bucket,
)
from staywise.operators.reshaping import stack, unpivot_numeric
from staywise.operators.splitting import get_training_rows
from staywise.sources.storage import checkpoint_table, create_small_df

# The rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY of the row count.
_SKETCH_ACCURACY = 10_000
_QUANTILES_PER_CLASS = 2_000

# Above this many partitions, sketches are merged in two stages.
_DIRECT_MERGE = 64


def sketch_quantiles(
    table: DataFrame, by: Sequence[str], value: Column, levels: Sequence[float]
) -> DataFrame:
    """Compute each group's count ``n`` of non-null doubles and approximate ``quantiles`` at ``levels``.

    Every quantile is an observed value, and levels 0 and 1 give the exact minimum and maximum. For a
    large number P of input partitions, each task merges about sqrt(P) sketches and a second stage
    merges the results. Each stage gets half of the error budget.
    """
    n = F.count(value).alias("n")
    n_partitions = table.rdd.getNumPartitions()
    if n_partitions <= _DIRECT_MERGE:
        return table.groupBy(*by).agg(
            n, _approx_percentiles(value, levels, _SKETCH_ACCURACY)
        )

    def merge_group(sketches_pdf: pd.DataFrame) -> pd.DataFrame:
        return sketches_pdf.head(1).assign(
            n=sketches_pdf["n"].sum(), quantiles=[_merge_sketches(sketches_pdf, levels)]
        )

    grid_levels = np.linspace(0, 1, 2 * _SKETCH_ACCURACY + 1).tolist()
    salted_df = table.withColumn(
        "_lane", F.spark_partition_id() % math.isqrt(n_partitions)
    )
    partial_df = (
        salted_df.groupBy(*by, "_lane")
        .agg(n, _approx_percentiles(value, grid_levels, 2 * _SKETCH_ACCURACY))
        .drop("_lane")
    )
    return partial_df.groupBy(*by).applyInPandas(merge_group, partial_df.schema)


def approx_quartiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, min and max, and quartiles within 0.01% rank error."""
    stat_names = ("min_value", "p25", "p50", "p75", "max_value")
    sketches_df = align_to_features(
        _sketch_by_feature(table, columns, [0, *_upper_quantile_levels(4)]), columns
    )
    stat_cols = (F.col("quantiles")[i].alias(name) for i, name in enumerate(stat_names))
    return sketches_df.select(
        "feature", F.coalesce("n", F.lit(0)).alias("n"), *stat_cols
    )


def approx_churn_by_decile(split_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate decile edges on all rows, then compute the exact training churn rate per decile."""
    quantiles = dict(
        _sketch_by_feature(split_df, features, _upper_quantile_levels(10))
        .drop("n")
        .collect()
    )
    edges_by_feature = {name: quantiles.get(name) or [] for name in features}
    decile_cols = [
        (count_cuts_below(name, edges) + 1).alias(name)
        for name, edges in edges_by_feature.items()
    ]
    rates_df = (
        stack(
            get_training_rows(split_df),
            decile_cols,
            "feature",
            "decile",
            keep=[LABEL_COL],
        )
        .groupBy("feature", "decile")
        .agg(
            F.count("*").alias("n_train"),
            metrics.churn_rate_pct().alias("churn_rate_pct"),
        )
    )
    deciles_df = create_small_df(
        split_df.sparkSession,
        [
            (name, *decile)
            for name, edges in edges_by_feature.items()
            for decile in enumerate(edges, start=1)
        ],
        "feature string, decile int, upper_edge double",
    )
    return deciles_df.join(rates_df, ["feature", "decile"], "left").fillna(
        {"n_train": 0}
    )


def approx_gini(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ``n`` and ``n_left``, and ``gini`` within 0.0014, for a few groups in one scan.

    Each class is approximated by 2,000 evenly spaced quantiles of its scores. This shifts the class's
    empirical CDF by at most 0.00035, regardless of the score distribution or ties, and the Gini by
    at most twice that per class.
    """
    valid_score = F.when(metrics.has_label_and_score(), F.col("score"))
    levels = [(i + 0.5) / _QUANTILES_PER_CLASS for i in range(_QUANTILES_PER_CLASS)]
    sketches_df = checkpoint_table(
        sketch_quantiles(scores_df, [*by, LABEL_COL], valid_score, levels)
    )
    group_window = Window.partitionBy(*by)
    n_churned = F.when(F.col(LABEL_COL) == LEFT, F.col("n")).otherwise(0)
    sizes = F.struct(
        F.sum("n").over(group_window).alias("n"),
        F.sum(n_churned).over(group_window).alias("left"),
    )
    quantiles_df = sketches_df.withColumn("sizes", sizes).withColumn(
        "score", F.explode_outer("quantiles")
    )
    group_keys = [*by, "sizes"]
    gini_df = metrics.gini_from_score_ranges(
        metrics.aggregate_tied_scores(quantiles_df, group_keys), group_keys, "score"
    )
    return gini_df.select(*by, "sizes.n", F.col("sizes.left").alias("n_left"), "gini")


def approx_gains_curve(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the percentage of churners captured at each whole percent of rows, for a few large groups.

    Each value lies on the exact gains curve, within 0.01% of the rows from its nominal position.
    """
    valid_df = scores_df.where(metrics.has_label_and_score())
    sketches_df = sketch_quantiles(
        valid_df, by, F.col("score"), _upper_quantile_levels(100)
    )
    points_df = checkpoint_table(
        sketches_df.select(*by, F.posexplode("quantiles").alias("place", "score"))
    )
    # Give each threshold its own bucket, so the row counts below it and equal to it are both known.
    thresholds = {score for (score,) in points_df.select("score").collect()}
    edges = sorted(
        thresholds | {math.nextafter(score, math.inf) for score in thresholds}
    )
    histogram_df = (
        with_bucket(valid_df, "score", edges)
        .groupBy(*by, BUCKET)
        .agg(
            F.min("score").alias("score"),
            F.count("*").alias("record"),
            F.count_if(F.col(LABEL_COL) == LEFT).alias("bad"),
        )
    )
    totals_df = with_running_totals(
        histogram_df, by, "score", ["record", "bad"], edges=None
    )

    # Scale row counts by 100 to keep the comparison in integer arithmetic.
    total_pct = F.col("place") + 1
    n = F.col("total_record")
    n_tied = 100 * F.col("record")
    n_excess = F.least(
        F.greatest(100 * F.col("cum_record") - total_pct * n, F.lit(0)), n_tied
    )
    n_captured = F.col("cum_bad") - F.col("bad") * (n_excess / n_tied)
    return points_df.join(totals_df, [*by, "score"]).select(
        *by,
        total_pct.alias("total_pct"),
        n.alias("n"),
        F.coalesce(percent(n_captured, F.col("total_bad")), F.lit(0.0)).alias(
            "cum_bad_pct"
        ),
    )


def _upper_quantile_levels(parts: int) -> list[float]:
    return [i / parts for i in range(1, parts + 1)]


def _sketch_by_feature(
    table: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    return sketch_quantiles(
        unpivot_numeric(table, columns), ["feature"], F.col("value"), levels
    )


def _approx_percentiles(
    value: Column, levels: Sequence[float], accuracy: int
) -> Column:
    levels_array = F.expr(f"array({', '.join(f'{level!r}D' for level in levels)})")
    return F.percentile_approx(value, levels_array, accuracy).alias("quantiles")


def _merge_sketches(
    sketches_pdf: pd.DataFrame, levels: Sequence[float]
) -> np.ndarray | None:
    """Merge partial sketches into quantiles, weighting each point by the rows in the interval below it."""
    sketches_pdf = sketches_pdf[sketches_pdf["n"] > 0]
    if sketches_pdf.empty:
        return None
    points = np.stack(sketches_pdf["quantiles"])
    weights = np.outer(
        sketches_pdf["n"] / (points.shape[1] - 1), np.arange(points.shape[1]) > 0
    )
    return np.quantile(
        points.ravel(), levels, weights=weights.ravel(), method="inverted_cdf"
    )
