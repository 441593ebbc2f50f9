"""Per-batch row counts by outcome, stored in a file-based log that survives restarts."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from wattloom.runtime import checkpoint_with_metrics
from wattloom.sources.files import make_dirs
from wattloom.sources.journal import Journal

OUTCOMES = ACCEPTED, LATE, FAILED, SKIPPED = "accepted", "late", "failed", "skipped"
OutcomeCounts = Mapping[str, int]

_OBSERVATION_NAME = "outcomes"
_LOG_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("batch_id", "received", *OUTCOMES, "received_so_far")
)


class ProgressLog:
    """A log in a streaming job's ``progress`` directory: one JSON line per batch, readable while the stream runs."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self._folder = f"{output}/progress"
        self._journal = Journal(spark, self._folder)

    def record(self, batch_id: int, counts: OutcomeCounts) -> None:
        """Append a batch's counts to the log. Does nothing if a retried batch is already logged."""
        if not self._journal.has(batch_id):
            outcome_counts = {outcome: counts[outcome] or 0 for outcome in OUTCOMES}
            batch_total = sum(outcome_counts.values())
            previous_total = (self._journal.last() or {}).get("received_so_far", 0)
            self._journal.append(
                batch_id,
                received=batch_total,
                **outcome_counts,
                received_so_far=previous_total + batch_total,
            )

    def read(self) -> DataFrame:
        """Return each batch's 1-based ``batch_no``, ``received`` count, counts by outcome and ``received_so_far``."""
        make_dirs(self.spark, self._folder)
        entries_df = self.spark.read.schema(_LOG_SCHEMA).json(self._folder)
        return entries_df.select(
            (col("batch_id") + 1).cast("int").alias("batch_no"), *entries_df.columns[1:]
        )


def reading_outcome(non_null_outcome: Column | str = ACCEPTED) -> Column:
    """Return the outcome expression for live feed rows. Every job skips rows with a null reading."""
    return when(col("reading").isNull(), SKIPPED).otherwise(non_null_outcome)


def tally(rows: DataFrame, outcome: Column, weight: Column | int = 1) -> OutcomeCounts:
    """Count rows by outcome, with each row representing ``weight`` input rows."""
    return rows.agg(*_build_count_aggregates(outcome, weight)).first().asDict()


def checkpoint_with_counts(
    rows: DataFrame, outcome: Column
) -> tuple[DataFrame, OutcomeCounts]:
    """Checkpoint the rows and count them by outcome in the same pass."""
    checkpointed_df, *counts = checkpoint_with_metrics(
        rows, *_build_count_aggregates(outcome)
    )
    return checkpointed_df, dict(zip(OUTCOMES, counts))


def run_with_counts(
    rows: DataFrame, outcome: Column, action: Callable[[DataFrame], object]
) -> OutcomeCounts:
    """Run ``action``, which must evaluate the rows once, and return the outcome counts from that pass."""
    observation = Observation()
    action(rows.observe(observation, *_build_count_aggregates(outcome)))
    return dict.fromkeys(OUTCOMES, 0) | observation.get


def observe_outcomes(stream_df: DataFrame, outcome: Column) -> DataFrame:
    """Attach outcome counts to a stream as observed metrics for a :class:`ProgressListener`."""
    return stream_df.observe(_OBSERVATION_NAME, *_build_count_aggregates(outcome))


class ProgressListener(StreamingQueryListener):
    """Logs the :func:`observe_outcomes` metrics for one run of the query ``query_name``, then unregisters itself.

    Used for native streaming aggregations, where no handler sees the raw batches. Spark reports progress just
    after committing a batch, so a crash between the two loses the log entry, but never any data.
    """

    def __init__(self, progress_log: ProgressLog) -> None:
        self.query_name = f"wattloom-{uuid.uuid4().hex}"
        self.finished = threading.Event()
        self._log, self._run_id = progress_log, None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if (
            event.progress.runId == self._run_id
            and _OBSERVATION_NAME in event.progress.observedMetrics
        ):
            self._log.record(
                event.progress.batchId,
                event.progress.observedMetrics[_OBSERVATION_NAME].asDict(),
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._log.spark.streams.removeListener(self)
            self.finished.set()


def _build_count_aggregates(outcome: Column, weight: Column | int = 1) -> list[Column]:
    return [F.sum(when(outcome == name, weight)).alias(name) for name in OUTCOMES]
