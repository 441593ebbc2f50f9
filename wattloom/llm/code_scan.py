"""Compute inner products between many queries and packed one-bit codes using lookup tables.

Each code byte holds eight signs, so its contribution to an inner product is one of 256 values. These are precomputed
for a batch of queries. Scoring a code against the batch then reads one row per table, without unpacking the code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import flatten_bytes

# Sized so that the partial sums stay in the CPU cache while lookup table rows are added to them.
_QUERY_BATCH_SIZE = 64
_CODE_BATCH_SIZE = 2**11
# For longer codes, 16-bit sums would lose too much precision.
_SHORT_CODE_BYTES = 64
_BYTE_TO_SIGNS = (
    2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
)


class CodeScanner:
    """Scanner for one block of codes in a task. Products are in units of ``step``, with error at most ``rounding``."""

    def __init__(self, codes: pa.ChunkedArray) -> None:
        data, _ = flatten_bytes(codes.combine_chunks())
        self._bytes = data.reshape(len(codes), -1).T.copy()
        self._sum_type = np.int16 if len(self._bytes) <= _SHORT_CODE_BYTES else np.int32
        self.step = 2 * math.sqrt(8 * len(self._bytes)) / np.iinfo(self._sum_type).max
        self.rounding = self.step * len(self._bytes) / 2

    def products(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the inner products of each normalized query with the signs (1 or -1) of every code.

        The yielded arrays share a buffer, so consume each one before advancing the iterator.
        """
        code_count = self._bytes.shape[1]
        buffer = np.empty(
            (min(len(queries), _QUERY_BATCH_SIZE), code_count), self._sum_type
        )
        for query_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[query_start : query_start + _QUERY_BATCH_SIZE]
            tables = self._tables(query_batch)
            for code_start in range(0, code_count, _CODE_BATCH_SIZE):
                code_batch = self._bytes[:, code_start : code_start + _CODE_BATCH_SIZE]
                sums = np.zeros((code_batch.shape[1], len(query_batch)), self._sum_type)
                for table, byte_values in zip(tables, code_batch):
                    sums += table.take(byte_values, axis=0)
                buffer[
                    : len(query_batch), code_start : code_start + _CODE_BATCH_SIZE
                ] = sums.T
            yield from buffer[: len(query_batch)]

    def _tables(self, queries: np.ndarray) -> np.ndarray:
        """Build lookup tables indexed by byte position, byte value and query."""
        norms = np.linalg.norm(queries, axis=1)
        directions = np.zeros((8 * len(self._bytes), len(queries)))
        directions[: queries.shape[1]] = queries.T / np.where(
            norms, norms * self.step, 1
        )
        return np.rint(_BYTE_TO_SIGNS @ directions.reshape(-1, 8, len(queries))).astype(
            self._sum_type
        )
