"""Binary quantization of rotated vectors, with query inner products computed by popcount."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import flatten_bytes

_NUM_BIT_PLANES = 4
_MAX_LEVEL = 2**_NUM_BIT_PLANES - 1


def random_rotation(width: int, seed: int) -> np.ndarray:
    """Return a random orthogonal matrix, used to spread a vector's norm evenly across its components."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into 64-bit words, zero-padding the last word."""
    packed = np.zeros((len(bits), -(-bits.shape[1] // 64) * 8), np.uint8)
    packed[:, : -(-bits.shape[1] // 8)] = np.packbits(bits, axis=1)
    return packed.view(np.uint64)


def code_words(codes: pa.ChunkedArray) -> np.ndarray:
    """Return the codes as a ``(num_words, num_codes)`` array, so each word position is contiguous in memory."""
    data, _ = flatten_bytes(codes.combine_chunks())
    return data.view(np.uint64).reshape(len(codes), -1).T.copy()


@dataclass(frozen=True)
class BitPlanes:
    """A rotated query quantized to odd multiples of ``step``, as a sum of four sign vectors with power-of-two weights.

    ``error`` is the L2 norm of the quantization error.
    """

    planes: np.ndarray
    step: float
    error: float
    width: int

    @classmethod
    def of(cls, rotated_query: np.ndarray) -> BitPlanes:
        """Quantize a rotated query into bit planes, most significant first."""
        step = np.abs(rotated_query).max() / _MAX_LEVEL
        levels = np.rint((rotated_query / (step or 1) + _MAX_LEVEL) / 2).astype(
            np.uint8
        )
        planes = pack_bits(levels >> np.arange(_NUM_BIT_PLANES)[::-1, None] & 1)
        error = np.linalg.norm(rotated_query - (2.0 * levels - _MAX_LEVEL) * step)
        return cls(planes, float(step), float(error), len(rotated_query))

    def products(self, words: np.ndarray) -> np.ndarray:
        """Return the quantized query's inner product with each sign vector (+1/-1) from :func:`code_words`."""
        weighted_hamming = np.zeros(
            words.shape[1], np.min_scalar_type(_MAX_LEVEL * self.width)
        )
        for plane in self.planes:
            weighted_hamming += weighted_hamming
            for code_word, plane_word in zip(words, plane):
                weighted_hamming += np.bitwise_count(code_word ^ plane_word)
        return self.step * _MAX_LEVEL * self.width - 2 * self.step * weighted_hamming
