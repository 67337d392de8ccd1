"""Test helpers for comparing results, plus slow but simple reference implementations."""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(found, wanted), f"{found} != {wanted}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read all CSV files in a directory, treating only empty fields as null."""
    read = partial(pd.read_csv, keep_default_na=False, na_values=[""])
    return pd.concat(map(read, sorted(report_dir.glob("*.csv"))), ignore_index=True)


def pairwise_gini(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute Gini by comparing every positive (retained) score with every negative (churned) one."""
    scores, labels = np.asarray(scores, dtype=float), np.asarray(labels, dtype=float)
    positives, negatives = (
        scores[(labels == label) & ~np.isnan(scores)] for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(positives[:, None] > negatives)
        - np.mean(positives[:, None] < negatives)
    )


def run_concurrently(
    tasks: Mapping[Hashable, Callable[[], object]],
) -> dict[Hashable, Future]:
    """Run small jobs concurrently, since a single job leaves most cores idle during planning."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config for the duration of a ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _sorted_rows(table: pa.Table) -> list[list]:
    return sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if value is None or value != value:
        return (0, value is None)
    return (1, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
