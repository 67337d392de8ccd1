"""Column names shared across jobs, and feature type inference for all other columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

KEY_COL = "customerid"
LABEL_COL = "churn"
SPLIT_COL = "train_test"
FOLD_COL = "fold"
SNAPSHOT_COL = "snapshot_id"
REASON_COL = "reason"

LEFT, STAYED = 0, 1
TRAIN, TEST = "train", "test"
CATEGORICAL, NUMERIC = "categorical", "numeric"

# Required in a labelled customer table; other columns become features based on their data type.
REQUIRED_COLUMNS = (
    KEY_COL,
    "seniorcitizen",
    "tenure",
    "monthlycharges",
    "totalcharges",
    LABEL_COL,
)

# Default numeric features for the decile reports, in report order.
DECILE_FEATURES = ("monthlycharges", "totalcharges", "t_m_ratio", "tenure")

# Retention probability column for each model type.
SCORE_COLUMNS = {"Logistic": "prob_logistic", "RF": "prob_rf", "XGB": "prob_xgb"}

_NON_FEATURE_COLUMNS = (KEY_COL, LABEL_COL, SPLIT_COL, FOLD_COL, SNAPSHOT_COL)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"the table lacks the required columns: {', '.join(missing)}")


def infer_feature_types(df: DataFrame) -> dict[str, str]:
    """Map each feature of a cleaned table to its feature type, in column order.

    Strings are categorical; numbers and booleans are numeric. Columns of other types, such as
    timestamps, are treated as row metadata and skipped. Internal columns, whose names start with
    an underscore, are skipped too.
    """
    feature_types = {}
    for field in df.schema:
        if field.name in _NON_FEATURE_COLUMNS or field.name.startswith("_"):
            continue
        if isinstance(field.dataType, StringType):
            feature_types[field.name] = CATEGORICAL
        elif isinstance(field.dataType, (NumericType, BooleanType)):
            feature_types[field.name] = NUMERIC
    return feature_types


def get_feature_names(df: DataFrame, feature_type: str | None = None) -> list[str]:
    """Return the feature names of a cleaned table in column order, optionally filtered by type."""
    return [
        name
        for name, inferred in infer_feature_types(df).items()
        if feature_type in (None, inferred)
    ]
