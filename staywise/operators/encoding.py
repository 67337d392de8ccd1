"""Target encoding for categorical features and standard scaling for numeric features.

Both are fitted once and then reapplied to new data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staywise.columns import (
    CATEGORICAL,
    FOLD_COL,
    KEY_COL,
    LABEL_COL,
    LEFT,
    NUMERIC,
    STAYED,
    infer_feature_types,
    get_feature_names,
    require_columns,
)
from staywise.functions import sql
from staywise.functions.numbers import percent
from staywise.operators.joins import join_lookup, estimate_row_bytes
from staywise.operators.reshaping import stack, unpivot_categorical
from staywise.session import run_concurrently
from staywise.sources.storage import Store, checkpoint_table

INPUT_VECTOR = "inputs"

_FEATURES_TABLE = "saved_features"
_FEATURES_SCHEMA = "feature string, slot int, kind string, center double, spread double"
CODES_TABLE = "saved_codes"

# Features whose codes fit within these limits use a map literal instead of a join.
_INLINE_CODES = 64
_MAX_INLINE_BYTES = 2**16


def count_by_category(labelled: DataFrame) -> DataFrame:
    """Compute row count (``n``), churn count (``n_left``) and retention rate (``code``) per category."""
    counts_df = (
        unpivot_categorical(labelled, keep=[LABEL_COL])
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col(LABEL_COL) == LEFT).alias("n_left"),
        )
    )
    return counts_df.withColumn("code", (F.col("n") - F.col("n_left")) / F.col("n"))


def fit_target_encoding(train: DataFrame) -> DataFrame:
    """Compute each category's unsmoothed target encoding (``code``) and row count (``n``)."""
    return count_by_category(train).drop("n_left")


def fit_out_of_fold_encoding(folds_df: DataFrame, n_folds: int) -> DataFrame:
    """Compute :func:`fit_target_encoding` for each fold, using only the other folds' rows.

    A category seen only in the held-out fold falls back to the other folds' overall retention rate.
    """
    out_of_fold_filters = [F.col(FOLD_COL) != fold for fold in range(n_folds)]
    row_counts = [F.count_if(condition) for condition in out_of_fold_filters]
    retained_counts = [
        F.count_if(condition & (F.col(LABEL_COL) == STAYED))
        for condition in out_of_fold_filters
    ]
    retention_rates = F.array(*map(F.try_divide, retained_counts, row_counts))

    fallbacks = F.lit(folds_df.agg(retention_rates).first()[0]).cast("array<double>")
    category_stats_df = (
        unpivot_categorical(folds_df, keep=[FOLD_COL, LABEL_COL])
        .groupBy("feature", "category")
        .agg(F.array(*row_counts).alias("sizes"), retention_rates.alias("codes"))
        .select("*", F.posexplode("sizes").alias(FOLD_COL, "n"))
    )
    code = F.coalesce(F.get("codes", FOLD_COL), F.get(fallbacks, FOLD_COL))
    return category_stats_df.select(
        FOLD_COL, "feature", "category", "n", code.alias("code")
    )


def compare_target_encodings(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Compare saved and newly fitted encodings. A positive shift means churn has increased."""
    join_keys = ["feature", "category"]
    saved_code = F.col("saved_code")
    current_code = F.col("current_code")
    joined_df = saved.select(*join_keys, F.col("code").alias("saved_code")).join(
        current.select(*join_keys, "n", F.col("code").alias("current_code")),
        join_keys,
        "full",
    )
    status = (
        F.when(current_code.isNull(), "saved_only")
        .when(saved_code.isNull(), "current_only")
        .otherwise("both")
    )
    return joined_df.select(
        *join_keys,
        status.alias("status"),
        F.coalesce("n", F.lit(0)).alias("n"),
        saved_code,
        current_code,
        ((saved_code - current_code) * 100).alias("churn_shift_pct"),
    )


def fit_scaler(train: DataFrame) -> DataFrame:
    """Compute the count ``n``, ``mean`` and ``scale`` of each numeric feature, ignoring nulls."""
    numeric_cols = get_feature_names(train, NUMERIC)
    stats_df = train.agg(*map(_scaler_stats, numeric_cols))
    return stack(stats_df, numeric_cols, "feature", "moments").select(
        "feature", "moments.*"
    )


def _scaler_stats(name: str) -> Column:
    """Aggregate a column's count, mean and scale into a struct.

    Unlike in MLlib, the scale is the population standard deviation. It is 1 for a constant column.
    """
    x = sql.as_double(name)
    return F.expr(f"""struct(
        count({x}) AS n,
        if(min({x}) = max({x}), min({x}), avg({x})) AS mean,
        if(min({x}) = max({x}), 1D, stddev_pop({x})) AS scale
    ) AS {sql.column(name)}""")


class Feature(NamedTuple):
    """A model input. ``center`` is the mean if numeric, or the fallback code if categorical."""

    name: str
    kind: str
    center: float | None
    spread: float | None

    def scaled(self) -> Column:
        """Return a numeric feature's standardised value, aliased to the feature name."""
        centered = f"{sql.as_double(self.name)} - {sql.number(self.center)}"
        return self._named(f"try_divide({centered}, {sql.number(self.spread)})")

    def coded(self, unknown: str) -> Column:
        """Return a categorical feature's target-encoded value, aliased to the feature name."""
        error_message = sql.text(f"a value of {self.name} has no code")
        unknown_exprs = {
            "fallback": sql.number(self.center),
            "null": sql.number(None),
            "error": f"raise_error({error_message})",
        }
        if unknown not in unknown_exprs:
            raise ValueError(
                f"unknown must be one of {', '.join(unknown_exprs)}, not {unknown!r}"
            )
        return self._named(
            f"coalesce({_code_column_name(self.name)}, {unknown_exprs[unknown]})"
        )

    def _named(self, expression: str) -> Column:
        return F.expr(f"{expression} AS {sql.column(self.name)}")


@dataclass(frozen=True)
class Encoder:
    """A fitted transform from cleaned columns to model inputs.

    ``codes`` (feature, category, code) stays a DataFrame, since it grows with the customer table.
    """

    features: Sequence[Feature]
    codes: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> Self:
        """Fit encoding and scaling on cleaned training data, inferring feature types from the schema."""
        stats, codes_df = run_concurrently(
            train.sparkSession,
            lambda: train.agg(*_build_stats_aggregates(train)).first(),
            lambda: checkpoint_table(fit_target_encoding(train)),
        )
        return cls(_build_features(train, stats), codes_df)

    @classmethod
    def fit_out_of_fold(cls, folds_df: DataFrame, n_folds: int) -> list[Self]:
        """Fit one encoder per fold on the other folds' rows, sharing scans across all folds."""
        other_folds = F.array_remove(
            F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col(FOLD_COL)
        )
        by_fold = folds_df.withColumn(FOLD_COL, F.explode(other_folds)).groupBy(
            FOLD_COL
        )
        fold_stats = {
            row[FOLD_COL]: row
            for row in by_fold.agg(*_build_stats_aggregates(folds_df)).collect()
        }
        if len(fold_stats) < n_folds:
            raise ValueError("the training rows must fill at least two folds")
        codes_df = checkpoint_table(
            fit_out_of_fold_encoding(folds_df, n_folds).filter(F.col("n") > 0)
        )
        return [
            cls(
                _build_features(folds_df, fold_stats[fold]),
                codes_df.filter(F.col(FOLD_COL) == fold).drop(FOLD_COL),
            )
            for fold in range(n_folds)
        ]

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a saved encoder; no training data is needed."""
        version = store.current_version()
        return cls(load_features(version), version.read(CODES_TABLE))

    def save(self, store: Store) -> None:
        """Atomically replace the stored codes, scaling parameters and feature order."""
        with store.new_version() as version:
            self.write_tables(version)

    def write_tables(self, store: Store) -> None:
        """Write the codes, scaling parameters and feature order to a version the caller commits."""
        store.write(CODES_TABLE, self.codes)
        indexed_features = enumerate(self.features, start=1)
        rows = [(name, slot, *params) for slot, (name, *params) in indexed_features]
        store.write_rows(_FEATURES_TABLE, rows, _FEATURES_SCHEMA)

    def names(self, kind: str | None = None) -> list[str]:
        """Return the feature names in input order, optionally filtered by ``kind``."""
        return [
            feature.name for feature in self.features if kind in (None, feature.kind)
        ]

    def keeping(self, names: Sequence[str]) -> Self:
        """Return an encoder restricted to the given features, in the given order."""
        features_by_name = {feature.name: feature for feature in self.features}
        return type(self)([features_by_name[name] for name in names], self.codes)

    def encode(self, cleaned_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns followed by one encoded column named after each feature."""
        return self.with_inputs(cleaned_df).select(*keep, f"{INPUT_VECTOR}.*")

    def with_inputs(
        self, cleaned_df: DataFrame, unknown: str = "fallback"
    ) -> DataFrame:
        """Add an ``inputs`` struct of encoded values and an ``n_unseen`` count.

        ``unknown`` controls how null and unseen categories are handled: 'fallback' uses the
        fallback code, 'null' returns null and 'error' raises. ``n_unseen`` counts the row's
        non-null unseen categories. Null numeric values stay null.
        """
        require_columns(cleaned_df, self.names())
        encoded_cols = (
            feature.coded(unknown) if feature.kind == CATEGORICAL else feature.scaled()
            for feature in self.features
        )
        unseen_flags = [
            f"int({_unseen_category_expr(name)} IS NOT NULL)"
            for name in self.names(CATEGORICAL)
        ]
        new_cols = {
            INPUT_VECTOR: F.struct(*encoded_cols),
            "n_unseen": F.expr(" + ".join(unseen_flags) or "0"),
        }
        encoded_df = self._with_codes(cleaned_df).withColumns(new_cols)
        return encoded_df.selectExpr(*map(sql.column, [*cleaned_df.columns, *new_cols]))

    def assemble(self, cleaned_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, a ``features`` vector and a ``complete`` (no nulls) flag."""
        vector = F.array(f"{INPUT_VECTOR}.*").cast("array<double>")
        vectors_df = self.with_inputs(cleaned_df).select(
            *keep, vector.alias("features")
        )
        return vectors_df.withColumn(
            "complete", F.forall("features", lambda value: value.isNotNull())
        )

    def unseen_categories(self, cleaned_df: DataFrame) -> DataFrame:
        """Report the row count, customer count and percentage of rows for each unseen category."""
        categorical_cols = self.names(CATEGORICAL)
        df = checkpoint_table(cleaned_df.select(KEY_COL, *categorical_cols))
        unseen_exprs = (
            f"{_unseen_category_expr(name)} AS {sql.column(name)}"
            for name in categorical_cols
        )
        return (
            unpivot_categorical(
                self._with_codes(df).selectExpr(KEY_COL, *unseen_exprs), keep=[KEY_COL]
            )
            .groupBy("feature", "category")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct(KEY_COL).alias("n_customers"),
            )
            .withColumn("share_pct", percent(F.col("n_rows"), F.lit(df.count())))
        )

    def _with_codes(self, cleaned_df: DataFrame) -> DataFrame:
        """Add each categorical feature's code, or null, via a join or map literal depending on size."""
        df = cleaned_df
        for name, size_bytes in self._joined_bytes.items():
            lookup_df = self.codes.filter(F.col("feature") == name).selectExpr(
                f"category AS {sql.column(name)}", f"code AS {_code_column_name(name)}"
            )
            df = join_lookup(
                df, lookup_df, name, table_bytes=size_bytes, keys_from=cleaned_df
            )
        map_lookups = (
            f"try_element_at({map_sql}, {sql.column(name)}) AS {_code_column_name(name)}"
            for name, map_sql in self._literal_maps.items()
        )
        return df.selectExpr("*", *map_lookups)

    @cached_property
    def _joined_bytes(self) -> dict[str, int]:
        """The lookup table size in bytes for each feature too large for a map literal."""
        codes_df = self._codes_of(self.names(CATEGORICAL))
        sizes = (
            codes_df.groupBy("feature")
            .agg(F.count("*"), F.sum(estimate_row_bytes(codes_df)))
            .collect()
        )
        return {
            name: size_bytes
            for name, cardinality, size_bytes in sorted(sizes)
            if cardinality > _INLINE_CODES or size_bytes > _MAX_INLINE_BYTES
        }

    @cached_property
    def _literal_maps(self) -> dict[str, str]:
        """A category-to-code SQL map literal for each categorical feature that is not joined."""
        entries = {
            name: []
            for name in self.names(CATEGORICAL)
            if name not in self._joined_bytes
        }
        for name, category, code in self._codes_of(list(entries)).collect():
            entries[name] += [sql.text(category), sql.number(code)]
        return {
            name: f"CAST(map({', '.join(items)}) AS map<string, double>)"
            for name, items in entries.items()
        }

    def _codes_of(self, names: Sequence[str]) -> DataFrame:
        return self.codes.filter(sql.in_list_sql("feature", names)).select(
            "feature", "category", "code"
        )


def load_features(store: Store) -> list[Feature]:
    """Load the saved features in model input order."""
    features_df = store.current_version().read(_FEATURES_TABLE)
    selected_df = features_df.select("slot", "feature", "kind", "center", "spread")
    return [Feature(*fields) for _, *fields in sorted(selected_df.collect())]


def _code_column_name(name: str) -> str:
    """Return the name of the temporary column that holds a feature's code."""
    return sql.column(f"_code_{name}")


def _unseen_category_expr(name: str) -> str:
    """Build a SQL expression that returns the feature's value if it has no code, else null."""
    return f"if({_code_column_name(name)} IS NULL, {sql.column(name)}, NULL)"


def _build_stats_aggregates(train: DataFrame) -> list[Column]:
    return [
        F.avg(LABEL_COL).alias(LABEL_COL),
        *map(_scaler_stats, get_feature_names(train, NUMERIC)),
    ]


def _build_features(train: DataFrame, stats: Row) -> list[Feature]:
    return [
        (
            Feature(name, kind, stats[LABEL_COL], 1.0)
            if kind == CATEGORICAL
            else Feature(name, kind, stats[name]["mean"], stats[name]["scale"])
        )
        for name, kind in infer_feature_types(train).items()
    ]
