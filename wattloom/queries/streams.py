"""Streaming queries, each run by replaying an archived table in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, lit, max_by, struct

from wattloom.functions.dates import observed_date
from wattloom.plans.daily import reconcile_days
from wattloom.queries import REPLAY_BATCHES
from wattloom.runtime import run_concurrently, new_scratch_path
from wattloom.sources.tables import read_table, read_tables, get_table_path
from wattloom.streaming import feed, listener, requests
from wattloom.streaming.job import (
    StreamJob,
    read_archive_stream,
    read_inbox_stream,
    replay_archive,
)

_ARRIVAL_COLUMNS = {
    "readings": "update_id",
    "notifications": "notification_id",
    "prediction_requests": "request_id",
}


def export_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listener's per-property tables after processing all notifications."""
    return _run(spark, data_dir, listener.export_properties, "notifications")


def stream_dedup_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid readings from notifications, deduplicating re-sent properties and redelivered messages."""
    return _run(spark, data_dir, listener.distinct_readings, "notifications")


def stream_listener_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listener's notification, update and error counts per site."""
    return _run(spark, data_dir, listener.counters, "notifications")


def stream_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports incrementally and return the event count and last reading per series and day."""
    events = _run(spark, data_dir, feed.export_events, "series_files", "series_catalog")
    return events.groupBy("series_id", observed_date(), "site_id", "property_name").agg(
        count("*").alias("events"),
        max_by("reading", struct("observed_at", "line_no")).alias("last_reading"),
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per entity and property by event time; late rows never overwrite newer values."""
    return _run(spark, data_dir, feed.latest_state, "readings")


def stream_daily_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last reading per entity, property and day, updated as late rows arrive."""
    return _run(spark, data_dir, feed.daily_last, "readings")


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each day's last readings once, using a one-day watermark per site. The latest days remain open."""
    return _run_replay_job(spark, data_dir, feed.closed_days, "readings").read()


def reconcile_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily last readings with the closed-days stream: correct, pending, or revised/missed due to late rows."""
    output_dir = new_scratch_path(spark, "stream")
    _run_replay_job(spark, data_dir, feed.closed_days, "readings", output=output_dir)
    return reconcile_days(output_dir, output_dir)["reconciled_days"]


def stream_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the live feed to the tumbling-window means used in the CSV exports."""
    return _run(spark, data_dir, feed.bucket_means, "readings")


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live power readings outside the three-sigma bounds of their device's daily history."""
    return _run(spark, data_dir, feed.outlier_alerts, "readings", "site_days")


def stream_change_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications sent to subscribers, one row per message and property of the changed entity."""
    messages = _run_replay_job(
        spark, data_dir, feed.change_notifications, "readings", "twin_subscriptions"
    ).read()
    is_changed = (col("property_name") == col("changed_property")).alias("changed")
    return messages.select("*", inline("attrs")).select(
        "subscription_id",
        "update_id",
        "property_name",
        "entity_id",
        "reading",
        "observed_at",
        is_changed,
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests in arrival order, carrying last-known values across micro-batches."""
    static = ("registries", "model_files", "fallback_defaults")
    return _run_replay_job(
        spark, data_dir, requests.serve_requests, "prediction_requests", *static
    ).read()


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, late, failed and skipped rows per batch for the closed-days, twin and listener streams."""
    streams = {
        "closed_days": (feed.closed_days, "readings"),
        "twin": (feed.twin_updates, "readings", "twin_entities"),
        "listener": (listener.export_properties, "notifications"),
    }
    jobs = run_concurrently(
        spark,
        [
            partial(_run_replay_job, spark, data_dir, *stream)
            for stream in streams.values()
        ],
    )
    logs = [
        job.progress.read().select(lit(name).alias("stream_name"), "*")
        for name, job in zip(streams, jobs)
    ]
    return reduce(DataFrame.union, logs).filter(col("received") > 0)


def _run(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[..., StreamJob],
    table: str,
    *static: str,
) -> DataFrame:
    stream = read_archive_stream(
        spark, get_table_path(data_dir, table), table, REPLAY_BATCHES
    )
    job = make_job(
        stream,
        *read_tables(spark, data_dir, *static),
        new_scratch_path(spark, "stream"),
    )
    job.catch_up()
    return job.read()


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[..., StreamJob],
    table: str,
    *static: str,
    output: str = "",
) -> StreamJob:
    input_dir = new_scratch_path(spark, "inbox")
    output = output or new_scratch_path(spark, "stream")
    job = make_job(
        read_inbox_stream(spark, input_dir, table),
        *read_tables(spark, data_dir, *static),
        output,
    )
    replay_archive(
        read_table(spark, data_dir, table),
        _ARRIVAL_COLUMNS[table],
        input_dir,
        job,
        REPLAY_BATCHES,
    )
    return job
