"""Jobs that evaluate a saved model release against current labelled customer data.

Release tables are read from ``data_dir`` unless ``release_dir`` is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import CATEGORICAL, DECILE_FEATURES, LABEL_COL, SPLIT_COL, TEST
from staywise.functions.numbers import round_half_even
from staywise.models.release import Release, load_feature_importance
from staywise.operators import encoding, metrics, ranking, segments
from staywise.operators.encoding import INPUT_VECTOR
from staywise.plans import inputs, stages
from staywise.sources.storage import Store, checkpoint_table, create_small_df


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Write all evaluation reports for the saved models and return their Gini on each split."""
    release_store = Store(spark, release_dir or data_dir).current_version()
    return stages.write_reports(
        Store.for_output(spark, out_dir),
        inputs.read_split(spark, data_dir),
        Release.load(release_store),
        load_feature_importance(release_store),
        DECILE_FEATURES,
    )


def churn_rate_summary(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Report churn by category and decile, with feature importances from the saved random forest."""
    importance_df = checkpoint_table(
        load_feature_importance(Store(spark, release_dir or data_dir))
    )
    split_df = inputs.read_split(spark, data_dir)
    category_rates_df, decile_rates_df = segments.churn_by_segment(
        split_df, DECILE_FEATURES
    )

    def build_section(name: str, report_df: DataFrame) -> DataFrame:
        segment = F.col(name).cast("string").alias("segment")
        metric_cols = ("n", "churn_rate_pct", "importance", "position")
        return report_df.select(
            F.lit(name).alias("section"), "feature", segment, *metric_cols
        )

    categories_df = build_section(
        "category", segments.build_category_report(category_rates_df, importance_df)
    )
    deciles_df = build_section(
        "decile",
        segments.build_decile_report(decile_rates_df, importance_df, DECILE_FEATURES),
    )
    return categories_df.union(deciles_df)


def predicted_churn_by_segment(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compare each saved model's predicted churn with actual churn in every customer segment."""
    release = Release.load(Store(spark, release_dir or data_dir))
    scored_df = release.score(
        release.scorable(inputs.read_valid_accounts(spark, data_dir))
    )
    return segments.predicted_churn_by_segment(scored_df, release.score_columns)


def boosting_round_gini(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Report the saved boosted model's test Gini after each round, to help choose the number of trees."""
    release = Release.load(Store(spark, release_dir or data_dir), ["XGB"])
    model = release.models["XGB"]
    split_df = inputs.read_split(spark, data_dir, release.encoder.names())
    test_df = release.encoder.with_inputs(
        release.scorable(split_df.filter(F.col(SPLIT_COL) == TEST))
    )
    margins_df = checkpoint_table(
        test_df.select(LABEL_COL, model.running_margins(INPUT_VECTOR).alias("margins"))
    )

    # Round so that margins differing only by floating-point summation order count as ties.
    scores_df = margins_df.select(
        LABEL_COL, F.posexplode("margins").alias("step", "score")
    ).withColumn("score", round_half_even(F.col("score"), 9))
    trees_df = create_small_df(
        spark, enumerate(model.tree_numbers), "step int, tree_no int"
    )
    edges = ranking.compute_bucket_edges(
        margins_df, ranking.sample_array_element("margins")
    )
    gini_df = trees_df.join(metrics.gini(scores_df, ["step"], edges), "step", "left")
    return gini_df.select("tree_no", "n", "gini").fillna({"n": 0})


def saved_codes_against_current(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Compare the saved target encodings with ones fitted on current data to detect drift."""
    saved_df = (
        Store(spark, release_dir or data_dir)
        .current_version()
        .read(encoding.CODES_TABLE)
    )
    current_df = encoding.fit_target_encoding(
        inputs.read_training_rows(spark, data_dir, CATEGORICAL)
    )
    return encoding.compare_target_encodings(saved_df, current_df)
