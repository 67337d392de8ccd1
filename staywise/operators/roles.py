"""Map a table with custom column names to the schema that the modelling steps expect."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.columns import (
    FOLD_COL,
    KEY_COL,
    LABEL_COL,
    REASON_COL,
    SNAPSHOT_COL,
    SPLIT_COL,
    require_columns,
)
from staywise.functions import sql
from staywise.functions.numbers import finite_or_null

# Column names reserved by the modelling steps. Features that collide with them are prefixed.
_RESERVED_NAMES = {
    KEY_COL,
    LABEL_COL,
    SPLIT_COL,
    FOLD_COL,
    SNAPSHOT_COL,
    REASON_COL,
    "inputs",
    "n_unseen",
    "intercept",
}
_FEATURE_PREFIX = "feature_"


@dataclass(frozen=True)
class ColumnRoles:
    """The roles of a table's columns. Unlisted columns are features, handled by data type.

    The ``label`` maps to 1 for exact matches of ``positive``, 0 for those of ``negative`` and null
    otherwise. ``categorical`` columns are encoded as categories even if they are numeric.
    """

    key: str
    label: str
    positive: Collection[Any] = (1,)
    negative: Collection[Any] = (0,)
    categorical: Collection[str] = ()
    ignored: Collection[str] = ()

    def __post_init__(self) -> None:
        if self.key == self.label or set(self.positive) & set(self.negative):
            raise ValueError(
                "the key and the label must differ, and so must the label's classes"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the key, the features and the label if present, nulling non-finite feature values."""
        require_columns(df, [self.key, *self.categorical])
        features = [
            self._feature(name, dtype).alias(_safe_feature_name(name))
            for name, dtype in df.dtypes
            if name not in (self.key, self.label, *self.ignored)
        ]
        key = F.col(sql.column(self.key)).alias(KEY_COL)
        raw_label = F.col(sql.column(self.label))
        if self.label not in df.columns:
            return df.select(key, *features)
        label = F.when(raw_label.isin(*self.positive), 1).when(
            raw_label.isin(*self.negative), 0
        )
        return df.select(key, *features, label.alias(LABEL_COL))

    def restore(self, df: DataFrame) -> DataFrame:
        """Rename the key and label columns back to their original names."""
        original_names = {KEY_COL: self.key, LABEL_COL: self.label}
        return df.toDF(*(original_names.get(name, name) for name in df.columns))

    def _feature(self, name: str, dtype: str) -> Column:
        value = F.col(sql.column(name))
        value = finite_or_null(value) if dtype in ("double", "float") else value
        return value.cast("string") if name in self.categorical else value


def _safe_feature_name(name: str) -> str:
    name = name.replace(".", "_")
    is_reserved = name.lower() in _RESERVED_NAMES or name.startswith(
        ("_", "prob_", "margin_", _FEATURE_PREFIX)
    )
    return _FEATURE_PREFIX + name if is_reserved else name
