"""Gap (delta) encoding for sorted position lists, using about one byte per entry for dense lists."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# This byte skips 255 positions without emitting one. Any smaller value skips that many positions and emits the next.
_SKIP_BYTE = 255


def encode_gaps(positions: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Encode each list between consecutive ``bounds``. Its positions must be distinct, ascending and zero-based."""
    gaps = np.diff(positions, prepend=0) - 1
    list_starts = bounds[bounds < len(positions)]
    gaps[list_starts] = positions[list_starts]
    skip_counts = gaps // _SKIP_BYTE
    offsets = np.append(0, np.cumsum(skip_counts + 1))
    encoded = np.full(offsets[-1], _SKIP_BYTE, np.uint8)
    encoded[offsets[1:] - 1] = gaps - skip_counts * _SKIP_BYTE
    return [
        encoded[start:end].tobytes()
        for start, end in pairwise(offsets[bounds].tolist())
    ]


def decode_gaps(encoded: bytes) -> np.ndarray:
    """Decode one position list produced by :func:`encode_gaps`."""
    gaps = np.frombuffer(encoded, np.uint8)
    emits_position = gaps < _SKIP_BYTE
    return (gaps + emits_position).cumsum(dtype=np.intp)[emits_position] - 1
