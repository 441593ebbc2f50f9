"""Tests for streaming jobs under crashes, duplicate delivery and late data."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import count, inline, struct

from tests.brute_force import BruteForceReference
from tests.comparing import assert_same_rows, to_records, run_sql
from tests.odd_tables import KETTLE
from wattloom.operators.ordering import split_into_batches
from wattloom.queries import ingest_sql, streams_sql
from wattloom.sources.notifications import explode_properties, parse_bodies
from wattloom.streaming import feed, listener, requests
from wattloom.streaming.job import read_archive_stream, read_inbox_stream
from wattloom.streaming.progress import ProgressLog


@pytest.fixture
def deliver(spark, odd, tmp_path):
    """Return a function that feeds batches to a job, restarting it for each batch, and reads its output."""

    def run_batches(make_job, table_names: list[str], batches, crash: bool = False):
        inbox_dir = str(tmp_path / "inbox")
        output_dir = tmp_path / "output"

        def restart_job():
            job = make_job(
                read_inbox_stream(spark, inbox_dir, table_names[0]),
                *map(odd, table_names[1:]),
                str(output_dir),
            )
            job.catch_up()
            return job

        for batch in batches:
            batch.write.parquet(inbox_dir, mode="append")
            job = restart_job()
        if crash:
            delete_last_commit(output_dir)
            job = restart_job()
        return job.read()

    return run_batches


@pytest.fixture
def logged(spark, tmp_path):
    """Return a function that collects columns, in batch order, from the progress log of the job run by `deliver`."""
    progress_log = ProgressLog(spark, str(tmp_path / "output"))
    return (
        lambda *columns: progress_log.read()
        .orderBy("batch_no")
        .select(*columns)
        .collect()
    )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("make_job", "static", "sql"),
    [
        (feed.latest_state, [], streams_sql.STREAM_LATEST_STATE),
        (feed.daily_last, [], streams_sql.STREAM_DAILY_LAST),
        (feed.bucket_means, [], streams_sql.STREAM_BUCKET_MEANS),
        (feed.outlier_alerts, ["site_days"], streams_sql.STREAM_OUTLIER_ALERTS),
    ],
    ids=["latest_state", "daily_last", "bucket_means", "outlier_alerts"],
)
def test_handles_out_of_order_readings_and_replay_after_crash(
    deliver, logged, odd, odd_dir, make_job, static, sql
):
    batches = [split_into_batches(odd("readings"), "update_id", 2)[1], odd("readings")]
    output_df = deliver(make_job, ["readings", *static], batches, crash=True)
    assert_same_rows(output_df, run_sql(odd_dir, sql))
    assert logged("received", "accepted") == [
        batch.agg(count("*"), count("reading")).first() for batch in batches
    ]


@pytest.mark.parametrize(
    ("make_job", "sql"),
    [
        (listener.distinct_readings, streams_sql.STREAM_DEDUP_NOTIFICATIONS),
        (listener.counters, streams_sql.STREAM_LISTENER_COUNTERS),
    ],
    ids=["distinct_readings", "counters"],
)
def test_notifications_are_not_double_counted_after_crash(
    deliver, logged, odd, odd_dir, make_job, sql
):
    batches = reversed(split_into_batches(odd("notifications"), "notification_id", 2))
    assert_same_rows(
        deliver(make_job, ["notifications"], batches, crash=True), run_sql(odd_dir, sql)
    )
    assert logged("batch_no", "accepted", "failed", "received_so_far") == [
        (1, 0, 8, 8),
        (2, 8, 0, 16),
    ]


def test_listener_partitions_by_property_and_quarantines_invalid_notifications(
    spark, deliver, odd, odd_dir, tmp_path
):
    batches = [
        odd("notifications").filter(f"notification_id % 2 = {remainder}")
        for remainder in (0, 1)
    ]
    output_df = deliver(
        listener.export_properties, ["notifications"], batches, crash=True
    )
    assert_same_rows(output_df, run_sql(odd_dir, streams_sql.EXPORT_NOTIFICATIONS))
    partition_dirs = list((tmp_path / "output" / "properties").glob("*=*"))
    assert len(partition_dirs) == output_df.select("property_name").distinct().count()
    quarantine_df = spark.read.parquet(str(tmp_path / "output" / "quarantine"))
    assert_same_rows(
        quarantine_df.select("notification_id"), [(n,) for n in range(8, 16)]
    )


def test_exports_are_not_loaded_twice_after_crash(deliver, logged, odd, odd_dir):
    batches = reversed(split_into_batches(odd("series_files"), "file_id", 2))
    output_df = deliver(
        feed.export_events, ["series_files", "series_catalog"], batches, crash=True
    )
    assert_same_rows(output_df, run_sql(odd_dir, ingest_sql.INGEST_SERIES_FILES))
    assert sum(accepted for (accepted,) in logged("accepted")) == output_df.count()


def test_change_notifications_are_sent_exactly_once_and_parsed_by_listener(
    deliver, odd, odd_dir
):
    first_batch, _ = split_into_batches(odd("readings"), "update_id", 2)
    messages_df = deliver(
        feed.change_notifications,
        ["readings", "twin_subscriptions"],
        [first_batch, odd("readings")],
        crash=True,
    )
    parsed_df = explode_properties(
        parse_bodies(
            messages_df.withColumn(
                "notification_id", struct("subscription_id", "update_id")
            )
        )
    )
    expected_sql = f"""
        SELECT * EXCLUDE (observed_at, changed), strftime(observed_at, '%Y-%m-%dT%H:%M:%SZ') AS observed_text
        FROM ({streams_sql.STREAM_CHANGE_NOTIFICATIONS}) WHERE property_name <> 'type'"""
    assert_same_rows(
        parsed_df.select(
            "notification_id.*",
            "property_name",
            "entity_id",
            "reading",
            "observed_text",
        ),
        run_sql(odd_dir, expected_sql),
    )


def test_requests_are_served_exactly_once(deliver, odd, odd_dir):
    table_names = [
        "prediction_requests",
        "registries",
        "model_files",
        "fallback_defaults",
    ]
    first_batch, _ = split_into_batches(odd(table_names[0]), "request_id", 2)
    responses_df = deliver(
        requests.serve_requests,
        table_names,
        [first_batch.filter("site_id = 1"), odd(table_names[0])],
        crash=True,
    )
    assert_same_rows(
        responses_df, list(BruteForceReference(odd_dir).stream_score_requests())
    )


@pytest.mark.parametrize("files", [1, 7])
def test_archive_is_fully_streamed_in_multiple_batches(spark, odd, tmp_path, files):
    archive_dir = str(tmp_path / "archive")
    odd("readings").repartition(files).write.parquet(archive_dir)
    job = feed.latest_state(
        read_archive_stream(spark, archive_dir, "readings", batches=3),
        str(tmp_path / "output"),
    )
    job.catch_up()
    batch_sizes = [entry["received"] for entry in to_records(job.progress.read())]
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == odd("readings").count()


def test_day_is_finalized_once_after_grace_period_and_late_rows_are_retained(
    spark, deliver, table, tmp_path
):
    def make_batch(*updates: tuple[int, datetime]):
        return table(
            "readings",
            [
                (n, 1, KETTLE, "EnergyDevice", "activePower", float(n), None, ts)
                for n, ts in updates
            ],
        )

    within_grace_batches = [
        make_batch(
            (1, datetime(2025, 3, 30, 0, 0)), (2, datetime(2025, 3, 31, 23, 59))
        ),
        make_batch((3, datetime(2025, 3, 30, 23, 30))),
    ]
    assert deliver(feed.closed_days, ["readings"], within_grace_batches).isEmpty()
    after_grace_batches = [
        make_batch((4, datetime(2025, 4, 1, 0, 1))),
        make_batch((5, datetime(2025, 3, 30, 23, 45))),
    ]
    finalized_df = deliver(feed.closed_days, ["readings"], after_grace_batches)
    assert_same_rows(
        finalized_df,
        [
            (
                1,
                KETTLE,
                "activePower",
                date(2025, 3, 30),
                3.0,
                datetime(2025, 3, 30, 23, 30),
            )
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output" / "late_rows")).select("update_id"),
        [(5,)],
    )


def test_change_notifications_handle_sites_arriving_in_separate_batches(
    deliver, odd, odd_dir
):
    site_batches = [
        odd("readings").filter(f"site_id % 2 = {remainder}") for remainder in (0, 1)
    ]
    messages_df = deliver(
        feed.change_notifications, ["readings", "twin_subscriptions"], site_batches
    )
    sent_df = messages_df.select("subscription_id", "update_id", inline("attrs")).drop(
        "unit_code"
    )
    assert_same_rows(
        sent_df,
        run_sql(odd_dir, streams_sql.STREAM_CHANGE_NOTIFICATIONS).select(
            sent_df.columns
        ),
    )
