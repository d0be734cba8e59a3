"""Ragged arrays stored as a flat array plus offsets: row i is values[offsets[i]:offsets[i + 1]]."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row in double precision. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def unpack(
    column: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a string or binary column, which must not contain nulls."""
    _, offset_buffer, data = (binary_column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_column) + 1, 8 * binary_column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each row's bytes into a binary column. Inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
