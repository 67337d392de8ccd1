"""Helpers for applying NumPy functions to Spark columns in Arrow batches."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import sql


def to_double_struct(columns: Sequence[str], struct_col: str | None = None) -> Column:
    """Build a struct of ``columns`` cast to double, read as fields of ``struct_col`` if given."""
    fields = (
        f"{sql.as_double(name, struct_col)} AS {sql.column(name)}" for name in columns
    )
    return F.expr(f"struct({', '.join(fields)})")


def structs_to_matrix(structs: pa.StructArray) -> np.ndarray:
    """Convert a :func:`to_double_struct` batch to a matrix with one row per field and NaN for null."""
    return np.stack(
        [field.to_numpy(zero_copy_only=False) for field in structs.flatten()]
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per matrix column."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_cols + 1, dtype=np.int32) * n_rows, matrix.T.ravel()
    )


def apply_scalar_udf(
    func: Callable[[np.ndarray], np.ndarray], inputs: Column
) -> Column:
    """Apply ``func`` to :func:`structs_to_matrix` batches, giving a double per row or null for null inputs."""

    @F.arrow_udf("double")
    def scalar_udf(batch: pa.Array) -> pa.Array:
        matrix = structs_to_matrix(batch)
        return pa.array(func(matrix), mask=np.isnan(matrix).any(axis=0))

    return scalar_udf(inputs)


def apply_array_udf(func: Callable[[np.ndarray], np.ndarray], inputs: Column) -> Column:
    """Apply a matrix-to-matrix ``func`` to :func:`structs_to_matrix` batches. Inputs must be non-null."""

    @F.arrow_udf("array<double>")
    def array_udf(batch: pa.Array) -> pa.Array:
        return matrix_to_lists(func(structs_to_matrix(batch)))

    return array_udf(inputs)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for known-valid indices; twice as fast as with a bounds check."""
    return values.take(indices, axis=0, mode="wrap")


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert a log-odds ``margin`` to a probability, avoiding overflow at both extremes."""
    odds = np.exp(-np.abs(margin))
    return np.maximum(odds, margin >= 0) / (1 + odds)
