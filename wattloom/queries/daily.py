"""Queries that build the daily table from each input source and profile it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from wattloom.operators import daily
from wattloom.operators.ordering import split_into_batches
from wattloom.plans import daily as jobs
from wattloom.plans.versions import compare_versions
from wattloom.queries import REPLAY_BATCHES
from wattloom.runtime import new_scratch_path, use_all_cores
from wattloom.sources.notifications import (
    explode_properties,
    has_observation_time,
    parse_bodies,
)
from wattloom.sources.property_tables import to_property_rows, classify_rows, valid_rows
from wattloom.sources.tables import read_table, read_tables


def build_daily_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per site and day from the listener's tables, using each entity's last value of the day."""
    return jobs.build_daily_table(
        read_table(spark, data_dir, "property_rows"), new_scratch_path(spark, "daily")
    )["daily"]


def daily_mean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide daily table from daily means, deduplicating redelivered rows before averaging."""
    means = daily.mean_of_day(
        daily.filter_measured_properties(_read_valid_rows(spark, data_dir)), "line_id"
    )
    return daily.filter_sites_with_power(
        daily.pivot_daily_totals(daily.subject_totals(means))
    )


def daily_rebuild_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and columns that change when the daily table is rebuilt from means instead of last values."""
    property_rows = read_table(spark, data_dir, "property_rows")
    output_dir = new_scratch_path(spark, "daily")
    for use_daily_means in False, True:
        jobs.build_daily_table(property_rows, output_dir, use_daily_means)
    changes = compare_versions(output_dir, "daily")["daily_changes"]
    return changes.select(
        *daily.DAY_KEY, explode("changed_columns").alias("column_name")
    )


def daily_dataset_discovered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per site and day, with calendar columns and a map of the site's device and room columns."""
    property_rows = read_table(spark, data_dir, "property_rows")
    return jobs.build_daily_table(
        property_rows, new_scratch_path(spark, "daily"), discover_columns=True
    )["daily"]


def files_to_daily_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table through the end-to-end pipeline: exports, twin, subscriptions and per-property tables."""
    inputs = read_tables(
        spark,
        data_dir,
        "series_catalog",
        "series_files",
        "twin_entities",
        "twin_subscriptions",
    )
    return jobs.exports_to_daily_table(*inputs, new_scratch_path(spark, "telemetry"))[
        "daily"
    ]


def notifications_to_daily_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table directly from archived notifications, as if the listener had written its tables first."""
    messages = use_all_cores(
        read_table(spark, data_dir, "notifications"), "notification_id"
    )
    properties = explode_properties(parse_bodies(messages)).filter(
        has_observation_time()
    )
    last_values = daily.last_of_day(
        valid_rows(
            classify_rows(
                daily.filter_measured_properties(to_property_rows(properties))
            )
        ),
        "line_id",
    )
    return daily.filter_sites_with_power(
        daily.pivot_daily_totals(daily.subject_totals(last_values))
    )


def refresh_daily_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the live feed into the stored daily table and return the result."""
    store = jobs.DailyStore(spark, new_scratch_path(spark, "daily"))
    batches = split_into_batches(
        read_table(spark, data_dir, "readings"), "update_id", REPLAY_BATCHES
    )
    for batch_id, batch in enumerate(batches):
        store.merge(batch, batch_id)
    return store.days.read()


def daily_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the daily table through CSV, counting missing values per row and converting them to nulls."""
    export_output = jobs.export_daily_csv(
        read_table(spark, data_dir, "site_days"), new_scratch_path(spark, "csv")
    )
    return daily.missing_as_null(
        export_output["daily_csv"].withColumn("missing_cells", daily.missing_cells())
    )


def daily_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid row per entity, property and day in the listener's tables."""
    return daily.last_of_day(_read_valid_rows(spark, data_dir), "line_id").select(
        "site_id",
        "property_name",
        "entity_id",
        "obs_date",
        "reading",
        "observed_at",
        "line_id",
    )


def daily_device_room_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily power for every device name and climate for every room in the data, alongside the site mean."""
    last_values = daily.last_of_day(
        daily.filter_measured_properties(_read_valid_rows(spark, data_dir)), "line_id"
    )
    return daily.subject_means(daily.subject_totals(last_values))


def daily_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-day count, mean, standard deviation and range of each value column per site."""
    return daily.column_profile(read_table(spark, data_dir, "site_days"))


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities, rooms and days covered by each site's property tables."""
    return daily.summarize_coverage(_read_valid_rows(spark, data_dir))


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rows(classify_rows(read_table(spark, data_dir, "property_rows")))
