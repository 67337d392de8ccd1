"""Jobs that profile features and customer segments without fitting a model."""

from pyspark.sql import DataFrame, SparkSession

from staywise.columns import (
    CATEGORICAL,
    DECILE_FEATURES,
    KEY_COL,
    LABEL_COL,
    NUMERIC,
    SPLIT_COL,
    TRAIN,
    get_feature_names,
)
from staywise.operators import metrics, profiling, ranking, segments, sketches
from staywise.operators.cleaning import clean_customers
from staywise.operators.encoding import Encoder
from staywise.operators.reshaping import unpivot_numeric
from staywise.operators.splitting import get_training_rows
from staywise.plans import inputs
from staywise.sources.storage import Store, checkpoint_table


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which encoded features still contain nulls, with training and test counts."""
    encoded_df = inputs.read_encoded(spark, data_dir)
    return profiling.null_audit(
        spark, profiling.summarise(encoded_df, get_feature_names(encoded_df))
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every encoded training column to check that the scales are comparable."""
    train_df = _read_encoded_training_columns(spark, data_dir)
    summaries = profiling.summarise(train_df, train_df.drop(SPLIT_COL).columns)
    return profiling.profile(train_df, summaries[TRAIN])


def abs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise absolute correlations of the encoded training features and the label."""
    train_df = _read_encoded_training_columns(spark, data_dir).drop(SPLIT_COL)
    return profiling.abs_correlation(train_df, train_df.columns)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned numeric features in one scan, with approximate quartiles."""
    cleaned_df = clean_customers(Store(spark, data_dir).read("accounts"))
    return sketches.approx_quartiles(cleaned_df, get_feature_names(cleaned_df, NUMERIC))


def single_feature_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate Gini per split; a gap indicates overfit target encoding."""
    split_df = inputs.read_split(spark, data_dir)
    numeric_cols = get_feature_names(split_df, NUMERIC)
    encoder = Encoder.fit(
        get_training_rows(split_df).select(
            LABEL_COL, *get_feature_names(split_df, CATEGORICAL)
        )
    )
    encoded_df = checkpoint_table(
        encoder.encode(split_df, keep=[SPLIT_COL, LABEL_COL, *numeric_cols])
    )
    feature_cols = get_feature_names(encoded_df)
    scores_df = unpivot_numeric(
        encoded_df, feature_cols, keep=[SPLIT_COL, LABEL_COL]
    ).withColumnRenamed("value", "score")
    bucket_edges = ranking.compute_bucket_edges(
        encoded_df, ranking.sample_column_value(feature_cols)
    )
    return metrics.gini(scores_df, ["feature", SPLIT_COL], bucket_edges).select(
        "feature", SPLIT_COL, "n", "gini"
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every valid customer to an exact decile of each feature in ``DECILE_FEATURES``."""
    valid_df = checkpoint_table(
        inputs.read_valid_accounts(spark, data_dir).select(KEY_COL, *DECILE_FEATURES)
    )
    bin_exprs = ranking.quantile_bins(valid_df, DECILE_FEATURES, 10)
    return valid_df.select(
        KEY_COL,
        *(bin_expr.alias(f"{name}_bin") for name, bin_expr in bin_exprs.items()),
    )


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training churn rate of every category to identify high-churn segments."""
    return segments.churn_by_category(
        inputs.read_training_rows(spark, data_dir, CATEGORICAL)
    )


def churn_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by decile of each feature in ``DECILE_FEATURES``, in wide format."""
    split_df = inputs.read_split(spark, data_dir, DECILE_FEATURES)
    return segments.pivot_decile_rates(
        segments.churn_by_decile(split_df, DECILE_FEATURES), DECILE_FEATURES
    )


def approx_churn_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn by approximate decile, with bin edges that can be reused on other tables."""
    split_df = inputs.read_split(spark, data_dir, DECILE_FEATURES)
    return sketches.approx_churn_by_decile(split_df, DECILE_FEATURES)


def _read_encoded_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_table(
        get_training_rows(inputs.read_encoded(spark, data_dir)).drop(KEY_COL)
    )
