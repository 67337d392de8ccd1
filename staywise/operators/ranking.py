"""Exact ranks, running totals and quantiles that never sort a whole group in one task.

Values are range-partitioned into ordered buckets. Buckets are processed in parallel, and only the
per-bucket totals are accumulated across them. Bucket edges come from a sample, but they only affect
load balancing: any edges give the same result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staywise.functions import sql
from staywise.functions.arrays import to_double_struct
from staywise.functions.numbers import finite_or_null
from staywise.operators.joins import get_shuffle_partitions
from staywise.sources.storage import checkpoint_table, create_small_df

BUCKET = "_bucket"

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 20_000
_SAMPLES_PER_BUCKET = 100

# Features are identified by their index in the column list.
_BUCKET_KEY_SCHEMA = f"feature bigint, {BUCKET} bigint"


def compute_bucket_edges(
    df: DataFrame, value: Column | str, n_rows: int | None = None
) -> list[float]:
    """Compute edges that split ``value`` into a few buckets per shuffle partition.

    The edges come from a fixed-size sample. Triggers a count unless ``n_rows`` is given.
    """
    if n_rows is None:
        n_rows = df.count()
    n_buckets = min(_BUCKETS_PER_TASK * get_shuffle_partitions(df), _MAX_BUCKETS)
    fraction = min(1.0, _SAMPLES_PER_BUCKET * n_buckets / max(n_rows, 1))
    sample_df = df.sample(fraction, seed=0).select(value).toDF("x")
    sample = np.sort(
        sample_df.select(finite_or_null(F.col("x").cast("double")))
        .toArrow()[0]
        .drop_null()
    )
    return np.unique(sample[:: max(1, math.ceil(len(sample) / n_buckets))][1:]).tolist()


def sample_array_element(values: Column | str) -> Column:
    """Pick a pseudo-random element of each row's array, to estimate the overall distribution."""
    return F.get(
        values, F.pmod(F.hash(F.monotonically_increasing_id()), F.size(values))
    )


def sample_column_value(columns: Sequence[str]) -> Column:
    """Pick one value per row from the numeric ``columns`` using :func:`sample_array_element`."""
    return sample_array_element(
        F.expr(f"array({', '.join(map(sql.as_double, columns))})")
    )


def with_bucket(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Add the bucket index of ``column``, or -1 where it is null."""
    # Adding 0 normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as distinct.
    splits = [-math.inf, *(edge + 0.0 for edge in edges or [0.0]), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET, handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(df.withColumn(column, F.col(column) + 0.0))
    return bucketed_df.withColumn(BUCKET, F.expr(f"coalesce(int({BUCKET}), -1)"))


def cumulative_window(by: Sequence[str], *order_cols: str | Column) -> WindowSpec:
    """Return a window from the first row of each group through the current row."""
    window = Window.partitionBy(*by).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    counts_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    edges: Sequence[float] | None,
) -> DataFrame:
    """Add ``cum_<name>`` and ``total_<name>`` within each group for every column in ``sum_cols``.

    ``counts_df`` must have one row per group and ``order_col`` value, with no nulls in these keys.
    Pass ``edges=None`` only when the number of values per group is known to be small.
    """
    if edges is None:
        return counts_df.select(
            "*",
            *(
                F.sum(name).over(cumulative_window(by, order_col)).alias(f"cum_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(Window.partitionBy(*by)).alias(f"total_{name}")
                for name in sum_cols
            ),
        )

    bucket_keys = [BUCKET, *by]
    bucketed_df = checkpoint_table(with_bucket(counts_df, order_col, edges))
    totals_df = bucketed_df.groupBy(bucket_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = with_running_totals(totals_df, by, BUCKET, sum_cols, None).select(
        *bucket_keys,
        *(
            (F.col(f"cum_{name}") - F.col(name)).alias(f"cum_{name}")
            for name in sum_cols
        ),
        *(f"total_{name}" for name in sum_cols),
    )
    bucket_window = cumulative_window(bucket_keys, order_col)
    cum_sums = {
        f"cum_{name}": F.col(f"cum_{name}") + F.sum(name).over(bucket_window)
        for name in sum_cols
    }
    return bucketed_df.join(offsets_df, bucket_keys).withColumns(cum_sums).drop(BUCKET)


class ValueRun(NamedTuple):
    """A run of ``size`` equal values in sorted order, preceded by ``before`` smaller values."""

    value: float
    before: int
    size: int


@dataclass(frozen=True)
class Quantiles:
    """The value runs adjacent to selected quantiles of a column's ``n`` sorted values.

    The quantile at ``level`` has the zero-based position ``level * (n - 1)``.
    """

    n: int
    runs: Sequence[ValueRun]

    def run_at(self, level: Fraction) -> ValueRun:
        """Return the run at a quantile, or the lower run if it falls between two."""
        return self._holding(math.floor(level * (self.n - 1)))

    def interpolated(self, level: Fraction) -> float:
        """Return the quantile at ``level``, linearly interpolated between adjacent values."""
        position, remainder = divmod(level * (self.n - 1), 1)
        lower = self._holding(position).value
        if remainder == 0:
            return lower
        return lower + (self._holding(position + 1).value - lower) * remainder

    def _holding(self, position: int) -> ValueRun:
        return next(
            run for run in self.runs if run.before <= position < run.before + run.size
        )


def quantile_levels(n_bins: int) -> list[Fraction]:
    """Return the interior quantile levels for ``n_bins`` equal-frequency bins."""
    return [Fraction(i, n_bins) for i in range(1, n_bins)]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Iterable[Fraction],
    n_rows: int | None = None,
) -> dict[str, Quantiles]:
    """Compute exact quantiles at ``levels`` for each column with at least one non-null value.

    Bucket counts identify the buckets that contain a quantile, and only their values are shuffled.
    Per quantile, at most three buckets are broadcast and at most three values are collected.
    Tasks count Arrow batches column by column, which is far cheaper than unpivoting to one row per
    value. Passing ``n_rows`` saves a scan.
    """
    columns = list(dict.fromkeys(columns))
    if not columns:
        return {}
    numeric_df = df.select(to_double_struct(columns).alias("numbers"))
    edges = np.array(compute_bucket_edges(df, sample_column_value(columns), n_rows))

    def aggregate_counts(count_fn: Callable, key_schema: str) -> DataFrame:
        counts_df = numeric_df.mapInArrow(count_fn, f"{key_schema}, count bigint")
        return counts_df.groupBy(counts_df.columns[:-1]).agg(
            F.sum("count").alias("count")
        )

    def count_preceding(by: Sequence[str], order_col: str) -> Column:
        return F.sum("count").over(cumulative_window(by, order_col)) - F.col("count")

    # Widen each bucket or run by one position on both sides to keep the values for interpolation.
    is_near_quantile = "share -> share * (n - 1) BETWEEN before - 1 AND before + count"
    levels_sql = f"array({', '.join(map(sql.number, levels))})"
    bucket_keys = ["feature", BUCKET]
    target_buckets = (
        aggregate_counts(partial(_count_buckets, edges), _BUCKET_KEY_SCHEMA)
        .withColumn("before", count_preceding(["feature"], BUCKET))
        .withColumn("n", F.sum("count").over(Window.partitionBy("feature")))
        .withColumn("shares", F.expr(f"filter({levels_sql}, {is_near_quantile})"))
        .filter("size(shares) > 0")
        .drop("count")
        .collect()
    )
    has_cut = np.zeros((len(columns), len(edges) + 1), dtype=bool)
    for feature_idx, bucket, *_ in target_buckets:
        has_cut[feature_idx, bucket] = True

    schema = f"{_BUCKET_KEY_SCHEMA}, before bigint, n bigint, shares array<double>"
    runs_df = (
        aggregate_counts(
            partial(_count_values, edges, has_cut),
            f"{_BUCKET_KEY_SCHEMA}, value double",
        )
        .join(
            F.broadcast(create_small_df(df.sparkSession, target_buckets, schema)),
            bucket_keys,
        )
        .withColumn("before", F.col("before") + count_preceding(bucket_keys, "value"))
        .filter(f"exists(shares, {is_near_quantile})")
    )

    runs_by_feature = defaultdict(list)
    for feature_idx, n, *run in runs_df.select(
        "feature", "n", "value", "before", "count"
    ).collect():
        runs_by_feature[feature_idx, n].append(ValueRun(*run))
    return {
        columns[feature_idx]: Quantiles(n, runs)
        for (feature_idx, n), runs in runs_by_feature.items()
    }


def _iter_non_null_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the non-null values of each :func:`to_double_struct` field, normalizing -0.0 to 0.0."""
    return (field.drop_null().to_numpy() + 0.0 for field in batch[0].flatten())


def _count_buckets(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's values by feature and bucket."""
    totals = defaultdict(int)
    for batch in batches:
        for feature_idx, values in enumerate(_iter_non_null_values(batch)):
            cum_counts = np.sort(values).searchsorted(edges)
            totals[feature_idx] += np.diff(cum_counts, prepend=0, append=len(values))
    for feature_idx, counts in totals.items():
        (buckets,) = counts.nonzero()
        yield _build_bucket_batch(feature_idx, buckets, count=counts[buckets])


def _count_values(
    edges: np.ndarray, has_cut: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each value's occurrences per batch and feature, in the buckets flagged by ``has_cut``."""
    for batch in batches:
        for feature_idx, values in enumerate(_iter_non_null_values(batch)):
            distinct, counts = np.unique(values, return_counts=True)
            buckets = edges.searchsorted(distinct, "right")
            mask = has_cut[feature_idx, buckets]
            if mask.any():
                yield _build_bucket_batch(
                    feature_idx, buckets[mask], value=distinct[mask], count=counts[mask]
                )


def _build_bucket_batch(
    feature_idx: int, buckets: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"feature": np.full_like(buckets, feature_idx), BUCKET: buckets, **columns}
    )


def quantile_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, Column]:
    """Return an expression per column for its exact, zero-based equal-frequency bin.

    Bins are right-closed. Unlike with ``ntile``, equal values always share a bin, so heavy ties
    leave some bins empty.
    """
    quantiles = exact_quantiles(df, columns, quantile_levels(n_bins))
    cut_points = {name: [] for name in columns}
    for name, column_quantiles in quantiles.items():
        cut_points[name] = [
            column_quantiles.run_at(level).value for level in quantile_levels(n_bins)
        ]
    return {name: count_cuts_below(name, cut_points[name]) for name in columns}


def count_cuts_below(column: str, cut_points: Iterable[float]) -> Column:
    """Count how many of a small set of ``cut_points`` are below ``column``; null if it is null."""
    value_sql = sql.as_double(column)
    indicators = (f"int({value_sql} > {sql.number(cut)})" for cut in cut_points)
    return F.expr(" + ".join([f"if({value_sql} IS NULL, NULL, 0)", *indicators]))


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the one-based row number in a total ordering of the whole DataFrame."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    sorted_df = checkpoint_table(
        sorted_df.withColumns(
            {BUCKET: F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # Collects one row per partition; IDs are consecutive within a partition.
    partition_stats = sorted(
        sorted_df.groupBy(BUCKET).agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (bucket, start - first_id)
        for (bucket, first_id, _), start in zip(partition_stats, starts)
    ]
    offsets = create_small_df(df.sparkSession, offsets, f"{BUCKET} int, _shift bigint")
    position = (F.col("_id") + F.col("_shift")).alias("position")
    return sorted_df.join(F.broadcast(offsets), BUCKET).select(*df.columns, position)
