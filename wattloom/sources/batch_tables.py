"""Parquet tables written in numbered batches, for incremental and streaming jobs.

Each batch has its own directory, which is immutable once complete. Writes are therefore idempotent: retrying a batch
after a crash neither loses nor duplicates rows. A batch's listing and read costs depend on the keys it touches, not
on the age of the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    max_by,
    pmod,
    to_json,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wattloom.runtime import (
    SMALL_FILE_WRITE_OPTIONS,
    broadcast_if_small,
    checkpoint_with_metrics,
)
from wattloom.sources.files import as_pattern, exists, matching_paths, move
from wattloom.sources.journal import Journal

STATE_BUCKETS_SETTING = "spark.wattloom.stateBuckets"
DEFAULT_STATE_BUCKETS = 8

_PARTITION_COLUMN = "part"
_VERSION_COLUMN = "stored_by_batch"
_PARTITIONS_PER_PAGE = 32


class PartitionSpec(NamedTuple):
    """A partitioning scheme: its ``name`` and the ``part`` expression that computes each row's partition number."""

    name: str
    part: Column


def partition_by_day(time_column: str) -> PartitionSpec:
    """Partition by day, for tables that grow over time."""
    return PartitionSpec("by day", zeroifnull(unix_date(col(time_column).cast("date"))))


def by_site(spark: SparkSession) -> PartitionSpec:
    """Hash-partition by site into ``spark.wattloom.stateBuckets`` buckets, for tables that grow with the fleet."""
    buckets = int(spark.conf.get(STATE_BUCKETS_SETTING, str(DEFAULT_STATE_BUCKETS)))
    return PartitionSpec(
        f"in {buckets} buckets of sites",
        pmod(xxhash64(col("site_id").cast("long")), buckets),
    )


class AppendTable:
    """An append-only table containing the rows of all its batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._schema: StructType | None = None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        self._schema = rows.schema
        _write_batch_idempotent(rows, self._folder, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        markers = matching_paths(self._spark, f"{self._folder}/batch_id=*/_SUCCESS")
        if not markers and not self._schema:
            raise FileNotFoundError(
                f"No rows have been committed to {self._folder} yet."
            )
        return _read(
            self._spark,
            [marker.removesuffix("/_SUCCESS") for marker in markers],
            self._schema,
        )


class UpsertTable:
    """A merge-on-read table with one row per key. Batches write only changed keys. The first key must be numeric.

    Reads take each key's values from its latest batch, or aggregate them with ``combine``. A partition that has changed
    ``snapshot_every`` times is compacted into a snapshot, and its older directories are no longer read. Adjacent
    partitions are grouped into pages. Each batch's commit marker lists the live directories of the pages it changed
    and points to earlier markers for the rest. Given a ``schema``, the table reads as empty before its first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: list[str],
        layout: PartitionSpec,
        *,
        schema: str | None = None,
        combine: Callable[[str], Column] = lambda name: max_by(name, _VERSION_COLUMN),
        snapshot_every: int = 16,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keys = keys
        self._layout = layout
        self._combine = combine
        self._snapshot_every = snapshot_every
        self._first_schema = schema and StructType.fromDDL(
            f"{schema}, {_VERSION_COLUMN} bigint"
        )
        self._markers = Journal(spark, f"{folder}/markers")
        if (marker := self._markers.last()) and marker["layout"] != layout.name:
            raise ValueError(
                f"{folder} is laid out {marker['layout']}, and can't be continued {layout.name}."
            )

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch is committed, considering only ids below ``before`` if given."""
        return self._markers.last(before) is not None

    def is_done(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Raise ``ValueError`` if it isn't but a later batch is."""
        return self._markers.has(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``."""
        live, schema = self._live(before)
        return self._combined(
            self._scan([path for paths in live.values() for path in paths], schema)
        )

    def read_merged(self) -> DataFrame:
        """Read a table written only by :meth:`merge`, skipping the shuffle for single-directory partitions."""
        live, schema = self._live(None)
        compacted = [paths[0] for paths in live.values() if len(paths) == 1]
        unmerged = [path for paths in live.values() if len(paths) > 1 for path in paths]
        return (
            self._scan(compacted, schema)
            .drop(_VERSION_COLUMN)
            .union(self._combined(self._scan(unmerged, schema)))
        )

    def look_up(
        self, rows: DataFrame, before: int, by: list[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return a checkpoint of ``rows`` and their matches prior to batch ``before``, by key or key prefix ``by``.

        Only partitions touched by ``rows`` are scanned, and a range filter on the first key is pushed down.
        """
        rows, _, existing = self._look_up(rows, before, by)
        return rows, existing

    def versions_near(self, rows: DataFrame, before: int) -> DataFrame:
        """Return all row versions prior to batch ``before`` within the partitions and first-key range of ``rows``.

        The result covers everything :meth:`look_up` would match, without checkpointing or shuffling ``rows``.
        """
        key = self._keys[0]
        parts, low, high = rows.agg(
            collect_set(self._layout.part.cast("string")), F.min(key), F.max(key)
        ).first()
        live, schema = self._live(before, parts)
        versions = self._scan(
            [path for part in parts for path in live.get(part, [])], schema
        )
        return versions.filter(col(key).between(low, high)).drop(_VERSION_COLUMN)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as new versions of their keys and return them as read back from storage."""
        versioned = rows.withColumn(_VERSION_COLUMN, lit(batch_id).cast("long"))
        is_new = not self.is_done(batch_id)
        schema = versioned.schema
        written = self._write("changes", versioned, batch_id)
        if is_new:
            marker = self._markers.last()
            live, pages = (
                (self._live(parts=written)[0], marker["pages"]) if marker else ({}, {})
            )
            changed = {
                part: [*live.get(part, []), path] for part, path in written.items()
            }
            to_compact = [
                path
                for paths in changed.values()
                if len(paths) > self._snapshot_every
                for path in paths
            ]
            if to_compact:
                snapshot = self._combined(self._scan(to_compact, schema)).withColumn(
                    _VERSION_COLUMN, lit(batch_id).cast("long")
                )
                changed |= {
                    part: [path]
                    for part, path in self._write(
                        "snapshots", snapshot, batch_id
                    ).items()
                }
            manifest = {
                "live": live | changed,
                "pages": pages | dict.fromkeys(map(_get_page_id, changed), batch_id),
            }
            self._markers.append(
                batch_id,
                layout=self._layout.name,
                schema=schema.jsonValue(),
                **manifest,
            )
        return self._scan(list(written.values()), schema).drop(_VERSION_COLUMN)

    def merge(
        self,
        rows: DataFrame,
        batch_id: int,
        reduce: Callable[[DataFrame], DataFrame],
        by: list[str] | None = None,
    ) -> DataFrame:
        """Reduce ``rows`` together with existing rows that match by key or key prefix ``by``, and upsert the result.

        ``reduce`` must return one row per key and accept its own output. Rows in new partitions are reduced only once.
        """
        rows = reduce(rows)
        if self.exists(before=batch_id):
            rows, part_exists, existing = self._look_up(rows, batch_id, by)
            rows = reduce(rows.filter(part_exists).unionByName(existing)).unionByName(
                rows.filter(~part_exists)
            )
        return self.upsert(rows, batch_id)

    def _look_up(
        self, rows: DataFrame, before: int, by: list[str] | None
    ) -> tuple[DataFrame, Column, DataFrame]:
        """Implement :meth:`look_up`, also returning the predicate that limits it to rows in existing partitions."""
        first_key = self._keys[0]
        part_expr = self._layout.part
        rows, row_count, parts, low, high = checkpoint_with_metrics(
            rows,
            count("*"),
            to_json(collect_set(part_expr.cast("string"))),
            F.min(first_key),
            F.max(first_key),
        )
        parts = json.loads(parts or "[]")
        live, schema = self._live(before, parts)
        versions = self._scan(
            [path for part in parts for path in live.get(part, [])], schema
        )
        part_exists = part_expr.isin([int(part) for part in parts if part in live])
        keys_df = broadcast_if_small(
            rows.filter(part_exists).select(by or self._keys), row_count
        )
        matching = versions.filter(col(first_key).between(low, high)).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return rows, part_exists, self._combined(matching.select(versions.columns))

    def _live(
        self, before: int | None = None, parts: Iterable[str] | None = None
    ) -> tuple[dict[str, list[str]], StructType]:
        """Return live directories by partition, plus the schema. Given ``parts``, load only their pages."""
        if marker := self._markers.last(before):
            live, pages = {}, marker["pages"]
            for page in sorted(
                pages if parts is None else pages.keys() & map(_get_page_id, parts),
                key=pages.get,
            ):
                paths_by_part = self._markers.last(before=pages[page] + 1)["live"]
                live |= {
                    part: paths
                    for part, paths in paths_by_part.items()
                    if _get_page_id(part) == page
                }
            return live, StructType.fromJson(marker["schema"])
        if not self._first_schema:
            raise FileNotFoundError(
                f"No rows have been committed to {self._folder} yet."
            )
        return {}, self._first_schema

    def _write(self, kind: str, rows: DataFrame, batch_id: int) -> dict[str, str]:
        partitioned = rows.withColumn(_PARTITION_COLUMN, self._layout.part).hint(
            "rebalance", _PARTITION_COLUMN
        )
        path = _write_batch_idempotent(
            partitioned.sortWithinPartitions(_PARTITION_COLUMN, self._keys[0]),
            f"{self._folder}/{kind}",
            batch_id,
            _PARTITION_COLUMN,
        )
        parts = [
            folder.rpartition("=")[2]
            for folder in matching_paths(self._spark, f"{path}/{_PARTITION_COLUMN}=*")
        ]
        return {
            part: f"{kind}/batch_id={batch_id}/{_PARTITION_COLUMN}={part}"
            for part in parts
        }

    def _scan(self, relative_paths: list[str], schema: StructType) -> DataFrame:
        return _read(
            self._spark, [f"{self._folder}/{path}" for path in relative_paths], schema
        )

    def _combined(self, versions: DataFrame) -> DataFrame:
        columns = [name for name in versions.columns if name != _VERSION_COLUMN]
        agg_exprs = [
            self._combine(name).alias(name)
            for name in columns
            if name not in self._keys
        ]
        return versions.groupBy(self._keys).agg(*agg_exprs).select(columns)


def append_partitioned_batch(
    rows: DataFrame, folder: str, column: str, batch_id: int
) -> None:
    """Append a batch to a table partitioned as ``<column>=<value>/batch_id=<id>``.

    The batch is staged, then its partitions are moved into place one by one. A retry moves only the remaining ones.
    """
    spark = rows.sparkSession
    staging_path = _write_batch_idempotent(rows, f"{folder}/_staging", batch_id, column)
    for path in matching_paths(spark, f"{as_pattern(staging_path)}/{column}=*"):
        move(spark, path, f"{folder}/{path.rpartition('/')[2]}/batch_id={batch_id}")


def _get_page_id(part: str) -> str:
    return str(int(part) // _PARTITIONS_PER_PAGE)


def _write_batch_idempotent(
    rows: DataFrame, folder: str, batch_id: int, partition_by: str | None = None
) -> str:
    """Write a batch directory. If it is already complete, run a no-op write so streaming state is still updated."""
    spark = rows.sparkSession
    path = f"{folder}/batch_id={batch_id}"
    if exists(spark, f"{path}/_SUCCESS"):
        rows.write.format("noop").mode("append").save()
        return path
    if exists(spark, path):
        move(spark, path, f"{folder}/_unfinished/{batch_id}-{uuid.uuid4().hex}")
    rows.write.options(**SMALL_FILE_WRITE_OPTIONS).parquet(
        path, partitionBy=partition_by, compression="zstd"
    )
    return path


def _read(
    spark: SparkSession, folders: list[str], schema: StructType | None
) -> DataFrame:
    if folders:
        return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
