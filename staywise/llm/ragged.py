"""Ragged arrays: variable-length rows in one flat array, where row i starts at ``offsets[i]``."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets. The last offset is the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc``, such as ``np.add`` or ``np.maximum``. Empty rows give 0."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), dtype=reduced.dtype)
    result[non_empty] = reduced
    return result


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row."""
    return reduce_rows(np.add, values, offsets)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array. Null lists become empty rows."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap rows of bytes in an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
