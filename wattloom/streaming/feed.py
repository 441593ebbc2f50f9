"""Streaming jobs for the live readings feed and incoming CSV exports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, struct, when, window

from wattloom.functions.entity_ids import parse_entity_id
from wattloom.operators import daily, outliers
from wattloom.operators.feed import (
    ENTITY_KEY,
    SERIES_KEY,
    TIME_ORDER,
    get_latest_per_key,
    drop_null_readings,
)
from wattloom.operators.lookup import LookupTable
from wattloom.operators.subscriptions import watched_updates_with_state
from wattloom.operators.twin_state import STATE_FIELDS
from wattloom.plans.twin import TwinStore
from wattloom.runtime import checkpoint, run_concurrently
from wattloom.sources import series_files as exports
from wattloom.sources.batch_tables import (
    AppendTable,
    UpsertTable,
    partition_by_day,
    by_site,
)
from wattloom.sources.notifications import build_entity_json, build_notification_json
from wattloom.streaming.closing import DAY_COLUMNS, DailyWindowFinalizer
from wattloom.streaming.job import (
    BatchHandler,
    StreamJob,
    build_dedup_handler,
    build_foreach_batch_job,
    build_upsert_job,
)
from wattloom.streaming.progress import (
    ACCEPTED,
    FAILED,
    SKIPPED,
    OutcomeCounts,
    run_with_counts,
    observe_outcomes,
    reading_outcome,
    tally,
)
from wattloom.vocabulary import POWER_PROPERTY

# The exports contain means over 684-minute buckets, aligned to 04:00 wall-clock time on 1 January 1970.
BUCKET_WIDTH = "684 minutes"
BUCKET_OFFSET = "4 hours"


def export_events(
    series_files: DataFrame, series_catalog: DataFrame, output: str
) -> StreamJob:
    """Parse incoming CSV exports and append the typed rows to ``events``, ingesting each file exactly once.

    The progress log counts lines: empty values count as skipped, and other lines that yield no event as failed.
    Large files in an export directory are read by byte range, so no task loads a whole file.
    """
    events_table = AppendTable(series_files.sparkSession, f"{output}/events")
    reason = col("reason")
    outcome = (
        when(reason.isNull(), ACCEPTED)
        .when(reason == "empty_value", SKIPPED)
        .otherwise(FAILED)
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> OutcomeCounts:
        lines_df = exports.parse_lines(
            series_catalog, exports.with_large_file_chunks(batch_df)
        )
        return run_with_counts(
            lines_df,
            outcome,
            lambda df: events_table.write(exports.events(df), batch_id),
        )

    return build_foreach_batch_job(
        series_files, output, ingest_batch, events_table.read
    )


def latest_state(readings: DataFrame, output: str) -> StreamJob:
    """Upsert the latest value per entity and property into ``state``. Late rows never overwrite newer ones."""
    updates_df = drop_null_readings(observe_outcomes(readings, reading_outcome()))
    latest_df = get_latest_per_key(
        updates_df, SERIES_KEY, TIME_ORDER, "reading", "unit_code"
    )
    return build_upsert_job(
        latest_df.select(*SERIES_KEY, *STATE_FIELDS, "update_id"),
        SERIES_KEY,
        output,
        "state",
    )


def twin_updates(
    readings: DataFrame, twin_entities: DataFrame, output: str
) -> StreamJob:
    """Merge the feed into the twin's ``state`` (last write wins, by arrival). Rejected updates go to ``rejected``."""
    store = TwinStore(twin_entities, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> OutcomeCounts:
        store.merge(batch_df, batch_id + 1)
        counts_df = batch_df.groupBy(
            *SERIES_KEY, when(isnotnull("reading"), True).alias("reading")
        ).count()
        outcome = reading_outcome(
            when(col("outcome") == ACCEPTED, ACCEPTED).otherwise(FAILED)
        )
        return tally(
            store.with_outcome(counts_df, batch_id + 1), outcome, weight=col("count")
        )

    return build_foreach_batch_job(readings, output, merge_batch, store.read)


def daily_last(readings: DataFrame, output: str) -> StreamJob:
    """Upsert the last reading per entity, property and day into ``days``, with no limit on lateness."""
    days_table = UpsertTable(
        readings.sparkSession,
        f"{output}/days",
        [*SERIES_KEY, "obs_date"],
        partition_by_day("obs_date"),
    )
    merge_batch = partial(
        days_table.merge, reduce=partial(daily.last_of_day, arrival="update_id")
    )
    return _build_readings_job(
        readings, output, merge_batch, lambda: days_table.read().select(DAY_COLUMNS)
    )


def closed_days(
    readings: DataFrame, output: str, grace: str = "1 day", max_jump_days: int = 1
) -> StreamJob:
    """Append each entity's last daily reading to ``days`` once, when its site is ``grace`` past the end of that day.

    Event time is tracked per site in ``clocks``. A date more than ``max_jump_days`` ahead of it stays open and closes
    no other days until most of the site confirms it. Rows that arrive for closed days are written to ``late_rows``.
    """
    finalizer = DailyWindowFinalizer(
        readings.sparkSession, output, grace, max_jump_days
    )
    return build_foreach_batch_job(
        readings, output, finalizer.add, finalizer.closed.read
    )


def bucket_means(readings: DataFrame, output: str) -> StreamJob:
    """Maintain the mean of each series per tumbling window in ``means``, deduplicating updates first."""
    spark = readings.sparkSession
    keys = [*SERIES_KEY, "bucket_start"]
    means_table = UpsertTable(
        spark, f"{output}/means", keys, partition_by_day("bucket_start")
    )

    def combine_means(partial_means_df: DataFrame) -> DataFrame:
        weighted_mean = F.sum(col("mean_value") * col("updates")) / F.sum("updates")
        return partial_means_df.groupBy(keys).agg(
            F.sum("updates").alias("updates"), weighted_mean.alias("mean_value")
        )

    def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
        bucketed_df = updates_df.withColumn(
            "bucket", window("observed_at", BUCKET_WIDTH, startTime=BUCKET_OFFSET)
        )
        partial_mean_columns = {
            "bucket_start": col("bucket.start"),
            "updates": lit(1),
            "mean_value": col("reading"),
        }
        means_table.merge(
            bucketed_df.withColumns(partial_mean_columns), batch_id, combine_means
        )

    dedup_handler = build_dedup_handler(
        spark, "update_id", "observed_at", output, merge_batch, sort_by=SERIES_KEY
    )
    return _build_readings_job(readings, output, dedup_handler, means_table.read_merged)


def outlier_alerts(readings: DataFrame, site_days: DataFrame, output: str) -> StreamJob:
    """Append power readings outside the bounds of their device's daily history to ``alerts``, once per update."""
    bounds_df = checkpoint(outliers.device_bounds(site_days))
    alerts_table = AppendTable(readings.sparkSession, f"{output}/alerts")
    dedup_handler = build_dedup_handler(
        readings.sparkSession, "update_id", "observed_at", output, alerts_table.write
    )
    columns = [
        "update_id",
        *ENTITY_KEY,
        "observed_at",
        "reading",
        "bounds.lower_bound",
        "bounds.upper_bound",
    ]

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        power_df = batch_df.filter(col("property_name") == POWER_PROPERTY)
        with_device_df = power_df.withColumn(
            "device_name", parse_entity_id(col("entity_id"))["id_name"]
        )
        with_bounds_df = LookupTable.for_rows(
            with_device_df, bounds_df, "site_id", "device_name"
        ).attach_to(with_device_df)
        outliers_df = with_bounds_df.filter(
            outliers.is_out_of_bounds(col("reading"), col("bounds"))
        )
        dedup_handler(outliers_df.select(columns), batch_id)

    return _build_readings_job(readings, output, write_alerts, alerts_table.read)


def change_notifications(
    readings: DataFrame, twin_subscriptions: DataFrame, output: str
) -> StreamJob:
    """Append one row to ``messages`` per subscription and watched update, with the entity's full state.

    Each message holds that state both as a notification body and in typed form. Updates are applied batch by batch,
    in ``update_id`` order within each, so an out-of-order update still takes effect when it arrives. State is persisted
    in a table rather than a state store, so that a hot entity can be split across tasks.
    """
    spark = readings.sparkSession
    state_table = UpsertTable(spark, f"{output}/state", SERIES_KEY, by_site(spark))
    messages_table = AppendTable(spark, f"{output}/messages")

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        previous_state_df = None
        if state_table.exists(before=batch_id):
            _, stored_df = state_table.look_up(
                updates_df.select(ENTITY_KEY).distinct(), batch_id, by=ENTITY_KEY
            )
            previous_state_df = checkpoint(stored_df)
        messages_df = _build_notifications(
            watched_updates_with_state(
                updates_df, twin_subscriptions, previous_state_df
            )
        )
        latest_df = get_latest_per_key(
            updates_df, SERIES_KEY, ["update_id"], "entity_type", *STATE_FIELDS
        )
        run_concurrently(
            spark,
            [
                partial(messages_table.write, messages_df, batch_id),
                partial(state_table.upsert, latest_df, batch_id),
            ],
        )

    dedup_handler = build_dedup_handler(
        spark, "update_id", "observed_at", output, process_batch, sort_by=SERIES_KEY
    )
    return _build_readings_job(readings, output, dedup_handler, messages_table.read)


def _build_readings_job(
    readings: DataFrame,
    output: str,
    handler: BatchHandler,
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that skips null readings and passes all other rows to ``handler``, counting them as accepted."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> OutcomeCounts:
        actions = [
            partial(handler, drop_null_readings(batch_df), batch_id),
            partial(tally, batch_df, reading_outcome()),
        ]
        return run_concurrently(batch_df.sparkSession, actions)[-1]

    return build_foreach_batch_job(readings, output, process_batch, read_output)


def _build_notifications(changes_df: DataFrame) -> DataFrame:
    identity = struct(col("entity_id").alias("id"), col("entity_type").alias("type"))
    exploded_df = changes_df.withColumn("subscription_id", explode("subscription_ids"))
    return exploded_df.select(
        "subscription_id",
        "update_id",
        *ENTITY_KEY,
        col("property_name").alias("changed_property"),
        "attrs",
        build_notification_json(
            col("subscription_id"), build_entity_json(identity, col("attrs"))
        ).alias("json_text"),
    )
