"""Replace a table by staging and swapping in a new version. Previous versions are archived, never deleted."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from wattloom.sources.files import (
    as_pattern,
    exists,
    get_qualified_uri,
    matching_paths,
    move,
)


class TableLocation:
    """Manages a table's canonical ``path``, ``<folder>/<name>``, which only ever holds one complete version.

    A new version is written under ``<folder>/_staging`` and swapped in once it is complete. The previous version
    is archived under ``<folder>/_replaced/<name>``; retention is left to the owner of the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.path = f"{folder}/{name}"
        self._spark = spark
        self._staging = f"{folder}/_staging/{name}"
        self._outgoing = f"{self._staging}.outgoing"
        self._archive = f"{folder}/_replaced/{name}"

    def is_taken(self) -> bool:
        """Recover from any interrupted swap, then return whether a table exists at this path."""
        self._settle()
        return exists(self._spark, self.path)

    def holds_any(self, file_uris: Iterable[str]) -> bool:
        """Return whether any of the URIs is the table path or is located under it."""
        table_parts = _split_uri(get_qualified_uri(self._spark, self.path))
        return any(
            _split_uri(uri)[: len(table_parts)] == table_parts for uri in file_uris
        )

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a staging path for the new version and swap it in on exit. If the block raises, keep the old one."""
        staging_path = f"{self._staging}-{uuid.uuid4().hex}"
        yield staging_path
        self._move_in(staging_path)

    def versions(self) -> list[str]:
        """List the archived versions, oldest first. Each is named by the UTC timestamp at which it was replaced."""
        self._settle()
        archive_paths = matching_paths(
            self._spark, f"{as_pattern(self._archive)}/[0-9]*Z"
        )
        return sorted(path.rpartition("/")[2] for path in archive_paths)

    def version_path(self, version: str | None = None) -> str:
        """Return the path of one of the archived :meth:`versions`, defaulting to the latest."""
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise FileNotFoundError(
                f"{self.path} has no such earlier version; it has {', '.join(versions) or 'none'}."
            )
        return f"{self._archive}/{version or versions[-1]}"

    def restore(self, version: str | None = None) -> None:
        """Restore one of the archived :meth:`versions`, using the same swap as for a new version."""
        self._move_in(self.version_path(version))

    def _move_in(self, folder: str) -> None:
        if self.is_taken():
            move(self._spark, self.path, self._outgoing)
        move(self._spark, folder, self.path)
        self._settle()
        self._spark.catalog.refreshByPath(self.path)

    def _settle(self) -> None:
        """Resolve a pending swap: archive the outgoing version if its replacement is in place, otherwise roll back."""
        if exists(self._spark, self._outgoing):
            archive_path = (
                f"{self._archive}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
            )
            move(
                self._spark,
                self._outgoing,
                archive_path if exists(self._spark, self.path) else self.path,
            )


def _split_uri(uri: str) -> list[str]:
    parts = urlsplit(uri)
    return [parts.scheme, parts.netloc, *unquote(parts.path).rstrip("/").split("/")]
