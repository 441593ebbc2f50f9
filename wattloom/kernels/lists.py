"""Conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a flat column to a NumPy array. Numeric nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened values, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.intp)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return to_numpy(pc.list_value_length(column).fill_null(0))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_matrix(
    values: np.ndarray, lengths: np.ndarray, padding: float, width: int = 0
) -> np.ndarray:
    """Convert flattened lists to matrix rows, padded to the longest list or ``width``, whichever is greater."""
    is_filled = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.full(is_filled.shape, padding)
    matrix[is_filled] = values
    return matrix


def list_matrix(column: ArrowColumn, padding: float, width: int = 0) -> np.ndarray:
    """Convert a list column to a padded matrix."""
    return to_matrix(
        to_numpy(pc.list_flatten(column)), list_lengths(column), padding, width
    )


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build lists of the given lengths from flat values or from the rows of a padded matrix."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        values = values[np.arange(values.shape[1]) < lengths[:, None]]
    return pa.ListArray.from_arrays(offsets(lengths), values)
