"""Unpivot columns to long format, so that one aggregation covers all features or all models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.columns import CATEGORICAL, get_feature_names
from staywise.functions import sql


def stack(
    df: DataFrame,
    columns: Sequence[str | Column],
    variable_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot like ``DataFrame.unpivot``, but return no rows instead of failing on empty ``columns``."""
    if not columns:
        placeholders = F.lit(None).cast("string").alias(variable_col), F.lit(
            None
        ).alias(value_col)
        return df.select(*keep, *placeholders).filter(F.lit(False))
    return df.unpivot(list(keep), list(columns), variable_col, value_col)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and a double ``value``, keeping nulls."""
    double_cols = [
        F.expr(f"{sql.as_double(name)} AS {sql.column(name)}") for name in columns
    ]
    return stack(df, double_cols, "feature", "value", keep)


def unpivot_categorical(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot all categorical features into ``feature`` and ``category``, dropping nulls."""
    feature_cols = [
        name for name in get_feature_names(df, CATEGORICAL) if name not in keep
    ]
    long_df = stack(df, feature_cols, "feature", "category", keep).filter(
        "category IS NOT NULL"
    )
    return long_df.withColumn("category", F.expr("string(category)"))
