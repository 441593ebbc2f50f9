"""Commit markers: one small JSON file per completed batch."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from functools import lru_cache

from pyspark.sql import SparkSession

from wattloom.sources.files import exists, move, read_bytes, write_bytes


class Journal:
    """A commit log ordered by ``batch_id``. Entries are written atomically and are immutable.

    Files are numbered consecutively, so the latest is found by exponential search without listing the directory.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._known = 0
        self._entry = lru_cache(4)(
            lambda index: json.loads(read_bytes(spark, self._path(index)))
        )

    def last(self, before: int | None = None) -> dict | None:
        """Return the latest entry, or None if there is none. Given ``before``, consider only lower batch ids."""
        count = self._length()
        if (
            before is not None
            and count
            and self._entry(count - 1)["batch_id"] >= before
        ):
            count = bisect_left(
                range(count - 1),
                before,
                key=lambda index: self._entry(index)["batch_id"],
            )
        return self._entry(count - 1) if count else None

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Raise ``ValueError`` if it isn't but a later batch is."""
        entry = self.last(before=batch_id + 1)
        latest = self.last()
        if entry and entry["batch_id"] == batch_id:
            return True
        if latest and latest["batch_id"] > batch_id:
            raise ValueError(
                f"Batch {batch_id} comes too late: batch {latest['batch_id']} is already done."
            )
        return False

    def append(self, batch_id: int, **metadata: object) -> None:
        """Record a batch as committed."""
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        write_bytes(
            self._spark,
            temp_path,
            f"{json.dumps({'batch_id': batch_id, **metadata})}\n".encode(),
        )
        move(self._spark, temp_path, self._path(self._length()))

    def _length(self) -> int:
        stride = 1
        while stride:
            if exists(self._spark, self._path(self._known + stride - 1)):
                self._known, stride = self._known + stride, 2 * stride
            else:
                stride //= 2
        return self._known

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:010d}.json"
