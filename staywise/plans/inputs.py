"""Shared readers that derive job inputs from the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staywise.columns import (
    KEY_COL,
    LABEL_COL,
    SNAPSHOT_COL,
    SPLIT_COL,
    get_feature_names,
)
from staywise.functions import sql
from staywise.operators.cleaning import clean_customers
from staywise.operators.encoding import Encoder
from staywise.operators.splitting import stratified_split, get_training_rows
from staywise.operators.validation import validate_customers, get_valid_accounts
from staywise.sources.storage import Store

BASE_COLUMNS = (KEY_COL, SPLIT_COL, LABEL_COL)


def read_valid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row for each customer in ``accounts`` that passes validation."""
    return get_valid_accounts(
        validate_customers(clean_customers(Store(spark, data_dir).read("accounts")))
    )


def read_split(
    spark: SparkSession, data_dir: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Return valid accounts with a ``train_test`` column, optionally limited to ``features``."""
    accounts_df = read_valid_accounts(spark, data_dir)
    if features is not None:
        accounts_df = accounts_df.select(KEY_COL, *features, LABEL_COL)
    return stratified_split(accounts_df)


def read_training_rows(
    spark: SparkSession, data_dir: str, feature_type: str | None = None
) -> DataFrame:
    """Return the cleaned training rows, optionally limited to features of ``feature_type``."""
    accounts_df = read_valid_accounts(spark, data_dir)
    feature_exprs = map(sql.column, get_feature_names(accounts_df, feature_type))
    return get_training_rows(
        stratified_split(accounts_df.selectExpr(KEY_COL, *feature_exprs, LABEL_COL))
    )


def read_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both splits with target encoding and scaling fitted on the training set."""
    split_df = read_split(spark, data_dir)
    return Encoder.fit(get_training_rows(split_df)).encode(split_df, keep=BASE_COLUMNS)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, unlabelled snapshots from ``account_feed``, including duplicates."""
    return clean_customers(Store(spark, data_dir).read("account_feed"), labelled=False)


def deduplicate_snapshots(df: DataFrame) -> DataFrame:
    """Deduplicate by snapshot ID. Call this last so that only the output columns are shuffled."""
    return df.dropDuplicates([SNAPSHOT_COL])
