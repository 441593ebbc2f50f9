"""Helpers to build and run streaming jobs and to read the inbox directories that feed them."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.operators.ordering import split_into_batches, deduplicate_and_sort
from wattloom.runtime import (
    SMALL_FILE_WRITE_OPTIONS,
    run_concurrently,
    new_scratch_path,
    get_default_task_count,
)
from wattloom.sources.batch_tables import UpsertTable, by_site
from wattloom.sources.files import make_dirs, matching_paths
from wattloom.sources.seen_ids import SeenIdStore
from wattloom.sources.tables import SCHEMAS, resolve_schema
from wattloom.streaming.progress import OutcomeCounts, ProgressLog, ProgressListener

log = logging.getLogger(__name__)

# Callback that processes one micro-batch, given its rows and batch ID.
BatchHandler = Callable[[DataFrame, int], object]

_MIN_ROWS_PER_FILE = 20_000
_LISTENER_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a function to ``read`` its output and a ``progress`` log.

    Each run resumes from the checkpoint. If ``is_observed``, a listener writes the log; otherwise each batch does.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    progress: ProgressLog
    is_observed: bool = False

    def start(self, interval: str) -> StreamingQuery:
        """Start the query with a processing-time trigger ``interval``, such as ``"1 minute"``."""
        return self._start(ProgressListener(self.progress), processingTime=interval)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        listener = ProgressListener(self.progress)
        self._start(listener, availableNow=True).awaitTermination()
        if self.is_observed and not listener.finished.wait(_LISTENER_TIMEOUT_SECONDS):
            log.warning(
                "Spark has not reported the end of the stream, so its last progress may be unlogged"
            )

    def _start(
        self, listener: ProgressListener, **trigger_options: object
    ) -> StreamingQuery:
        if self.is_observed:
            self.progress.spark.streams.addListener(listener)
        return (
            self.writer.queryName(listener.query_name)
            .trigger(**trigger_options)
            .start()
        )


def build_foreach_batch_job(
    stream_df: DataFrame,
    output: str,
    handler: Callable[[DataFrame, int], OutcomeCounts],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that calls ``handler`` on each batch and logs the returned counts before the batch commits."""
    progress_log = ProgressLog(stream_df.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_log.record(batch_id, handler(batch_df, batch_id))

    return StreamJob(
        _build_checkpointed_writer(stream_df, output).foreachBatch(process_batch),
        read_output,
        progress_log,
    )


def build_upsert_job(
    aggregates_df: DataFrame, keys: list[str], output: str, name: str
) -> StreamJob:
    """Build a job that upserts an observed stream's changed aggregates into the table ``name`` after each batch."""
    spark = aggregates_df.sparkSession
    table = UpsertTable(spark, f"{output}/{name}", keys, by_site(spark))
    writer = (
        _build_checkpointed_writer(aggregates_df, output)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )
    return StreamJob(writer, table.read, ProgressLog(spark, output), is_observed=True)


def build_dedup_handler(
    spark: SparkSession,
    id_column: str,
    time_column: str,
    output: str,
    handler: BatchHandler,
    sort_by: Sequence[str] = (),
) -> BatchHandler:
    """Wrap ``handler`` so that it only receives rows with previously unseen IDs, regardless of arrival order.

    The rows are first written to a staging table. Unlike a micro-batch, it supports repeated scans and column pruning,
    and it belongs to the job's own session, whose Python workers and generated code survive a query restart.
    ``sort_by`` lists the grouping keys used by ``handler``, so that rows with the same key are staged together.
    """
    seen_ids = SeenIdStore(spark, f"{output}/seen_ids", id_column, time_column)
    staging_path = new_scratch_path(spark, "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = seen_ids.unseen(batch_df, before=batch_id)
        deduplicated_df = (
            deduplicate_and_sort(unseen_df, [*sort_by, id_column])
            if sort_by
            else unseen_df.distinct()
        )
        deduplicated_df.write.options(**SMALL_FILE_WRITE_OPTIONS).parquet(
            staging_path, mode="overwrite"
        )
        staged_df = spark.read.schema(batch_df.schema).parquet(staging_path)
        run_concurrently(
            spark,
            [
                partial(action, staged_df, batch_id)
                for action in (handler, seen_ids.record)
            ],
        )

    return process_batch


def read_inbox_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the schema of the given input table."""
    make_dirs(spark, path)
    reader = spark.readStream.schema(resolve_schema(spark, path, table_name))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def read_archive_stream(
    spark: SparkSession, path: str, table_name: str, batches: int
) -> DataFrame:
    """Stream an archived table in roughly ``batches`` micro-batches, for jobs that do not depend on row order.

    The archive is read in place unless it has too few files, in which case it is first copied into smaller ones.
    """
    archive_df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    num_files = len(archive_df.inputFiles())
    if num_files < batches:
        path = new_scratch_path(spark, table_name)
        rows_per_batch = archive_df.count() / batches
        num_tasks = min(
            get_default_task_count(spark), max(1, rows_per_batch // _MIN_ROWS_PER_FILE)
        )
        archive_df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        ).parquet(path)
        num_files = len(matching_paths(spark, f"{path}/part-*"))
    return read_inbox_stream(
        spark, path, table_name, files_per_batch=max(1, round(num_files / batches))
    )


def replay_archive(
    archive_df: DataFrame, arrival: str, inbox_path: str, job: StreamJob, batches: int
) -> None:
    """Replay an archived table into a job's inbox in arrival order, letting the job catch up after each batch."""
    for batch_df in split_into_batches(archive_df, arrival, batches):
        batch_df.write.options(**SMALL_FILE_WRITE_OPTIONS).parquet(
            inbox_path, mode="append", compression="zstd"
        )
        job.catch_up()


def _build_checkpointed_writer(stream_df: DataFrame, output: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
