"""Compute feature importance from a forest's node table and flag low-importance features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.operators.ranking import cumulative_window
from staywise.sources.storage import create_small_df

CUMULATIVE_IMPORTANCE_THRESHOLD = 0.99


def compute_forest_importance(
    nodes_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's impurity decrease, normalised per tree and averaged over trees that split."""
    weighted_impurity = F.col("node_weight") * F.col("impurity")
    is_right_child = F.col("node_no") % 2 == 1
    children_df = nodes_df.groupBy(
        "tree_no", F.shiftright("node_no", 1).alias("node_no")
    ).agg(
        F.max(F.when(~is_right_child, weighted_impurity)).alias("left_mass"),
        F.max(F.when(is_right_child, weighted_impurity)).alias("right_mass"),
    )
    shares_df = (
        nodes_df.filter(F.col("feature") != "")
        .join(children_df, ["tree_no", "node_no"])
        .groupBy("tree_no", "feature")
        .agg(
            F.sum(weighted_impurity - F.col("left_mass") - F.col("right_mass")).alias(
                "decrease"
            )
        )
        .withColumn("whole", F.sum("decrease").over(Window.partitionBy("tree_no")))
        .filter(F.col("whole") > 0)
        .groupBy("feature")
        .agg(F.sum(F.col("decrease") / F.col("whole")).alias("shares"))
    )
    # Each tree's shares sum to 1, so the total over all features equals the number of trees.
    importance = F.col("shares") / F.round(F.sum("shares").over(Window.partitionBy()))
    return align_to_features(shares_df, features).select(
        "feature", F.coalesce(importance, F.lit(0.0)).alias("importance")
    )


def rank_importance(
    importance_df: DataFrame, threshold: float = CUMULATIVE_IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Add ``position``, ``cum_importance`` and ``trivial`` to a DataFrame with one row per feature.

    Features are flagged ``trivial`` once cumulative importance reaches ``threshold``, including the
    feature that crosses it. The top-ranked feature is never flagged.
    """
    window = cumulative_window([], F.desc("importance"), "feature")
    ranked_df = importance_df.withColumns(
        {
            "position": F.row_number().over(window),
            "cum_importance": F.sum("importance").over(window),
        }
    )
    reached_threshold = F.col("cum_importance") >= threshold
    return ranked_df.withColumn("trivial", reached_threshold & (F.col("position") > 1))


def get_low_importance_features(ranked_df: DataFrame) -> list[str]:
    """Return the feature names flagged by :func:`rank_importance`, most important first."""
    flagged_df = ranked_df.filter("trivial").select("position", "feature")
    return [feature for _, feature in sorted(flagged_df.collect())]


def align_to_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Left-join ``df`` onto ``features``, adding each feature's 1-based list position as ``slot``."""
    indexed_features = enumerate(features, start=1)
    return create_small_df(
        df.sparkSession, indexed_features, "slot int, feature string"
    ).join(df, "feature", "left")
