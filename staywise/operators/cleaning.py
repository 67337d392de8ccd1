"""Row-level cleaning of raw customer tables. Supports both batch and streaming DataFrames."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.columns import (
    LABEL_COL,
    LEFT,
    REASON_COL,
    REQUIRED_COLUMNS,
    STAYED,
    require_columns,
)
from staywise.functions.numbers import finite_or_null
from staywise.functions.text import try_parse_sql

ZERO_TENURE = "zero_tenure"
BAD_TOTAL = "bad_total"


def clean_customers(raw_df: DataFrame, labelled: bool = True) -> DataFrame:
    """Drop rows with zero tenure or malformed total charges, and cast columns for modelling.

    Does not deduplicate rows or keys; :mod:`staywise.operators.validation` handles duplicates.
    """
    return convert_values(
        _conform_schema(raw_df, labelled).filter(_drop_reason().isNull())
    )


def get_dropped_rows(raw_df: DataFrame, labelled: bool = True) -> DataFrame:
    """Return the raw rows that :func:`clean_customers` drops, each with its ``reason``."""
    return (
        _conform_schema(raw_df, labelled)
        .withColumn(REASON_COL, _drop_reason())
        .filter(F.col(REASON_COL).isNotNull())
    )


def malformed_totals(raw_df: DataFrame, labelled: bool = True) -> DataFrame:
    """Return the rows dropped for malformed total charges, which need correcting.

    Zero-tenure rows are excluded: a customer who has not been billed yet is not a data error.
    """
    return get_dropped_rows(raw_df, labelled).filter(F.col(REASON_COL) == BAD_TOTAL)


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and replace dots, which Spark parses as struct field access."""
    names = [name.lower().replace(".", "_") for name in df.columns]
    collisions = sorted(
        name for name, count in Counter([*names, REASON_COL]).items() if count > 1
    )
    if collisions:
        raise ValueError(
            f"these column names are repeated or reserved: {', '.join(collisions)}"
        )
    return df.toDF(*names)


def convert_values(df: DataFrame) -> DataFrame:
    """Parse total charges, cast the senior flag to string, add ``t_m_ratio`` and encode the label.

    ``t_m_ratio`` is total charges divided by monthly charges: the tenure implied by billing.
    """
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    conversions = {name: finite_or_null(F.col(name)) for name in float_cols}
    conversions["totalcharges"] = finite_or_null(
        F.col("totalcharges").try_cast("double")
    )
    conversions["seniorcitizen"] = F.col("seniorcitizen").cast("string")
    df = df.withColumns(conversions).withColumn(
        "t_m_ratio", finite_or_null(F.try_divide("totalcharges", "monthlycharges"))
    )
    if LABEL_COL not in df.columns:
        return df
    renamed_df = df.withColumnRenamed(LABEL_COL, "_answer")
    return renamed_df.withColumn(LABEL_COL, encode_label(F.col("_answer"))).drop(
        "_answer"
    )


def encode_label(raw_label: Column) -> Column:
    """Map exactly 'No' to 1 (retained), exactly 'Yes' to 0 (churned), and anything else to null."""
    label_str = raw_label.cast("string")
    return F.when(label_str == "No", STAYED).when(label_str == "Yes", LEFT)


def _conform_schema(raw_df: DataFrame, labelled: bool) -> DataFrame:
    df = normalise_column_names(raw_df)
    require_columns(
        df, [name for name in REQUIRED_COLUMNS if labelled or name != LABEL_COL]
    )
    return df


def _drop_reason() -> Column:
    parsed_total = try_parse_sql("string(totalcharges)", "double")
    is_malformed = F.expr(f"totalcharges IS NOT NULL AND {parsed_total} IS NULL")
    return F.when(F.col("tenure") == 0, ZERO_TENURE).when(is_malformed, BAD_TOTAL)
