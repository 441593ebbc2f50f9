"""Conversions between Arrow string arrays and flat NumPy byte buffers, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_ELEMENTS = 2**20


def iter_slices(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Slice string or list arrays at row boundaries, about a million elements per slice, to bound memory use."""
    for array in arrays:
        lengths = (
            pc.list_value_length(array)
            if pa.types.is_nested(array.type)
            else pc.binary_length(array)
        )
        slice_ids = (
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
            // _SLICE_ELEMENTS
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        yield from (array[start:end] for start, end in pairwise([*starts, len(array)]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. The texts must not be null."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given offsets into a binary array, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_into_lists(
    parent_indices: np.ndarray, values: np.ndarray, count: int
) -> pa.ListArray:
    """Group values into ``count`` int32 lists. The values must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, kind: type
) -> np.ndarray:
    """Convert numeric lists to the rows of a zero-padded matrix. The lists must not be null."""
    matrix = np.zeros((len(lists), width), kind)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def rows_to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value."""
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return split_bytes(data.ravel(), np.arange(len(data) + 1) * data.shape[1]).cast(
        pa.binary()
    )


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``rows`` rows each. The last table may be shorter."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        remainder_start = len(table) - len(table) % rows
        yield from (
            table.slice(start, rows) for start in range(0, remainder_start, rows)
        )
        pending = table.slice(remainder_start).to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)
