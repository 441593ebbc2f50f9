"""Queries over raw inputs: CSV exports, the listener's tables, notifications and the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import feed
from wattloom.plans import ingest
from wattloom.runtime import new_scratch_path, use_all_cores
from wattloom.sources import notifications, series_files
from wattloom.sources.tables import read_table, read_tables

TRIAL_REPLAY_EVENTS = 200


def ingest_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all catalogued CSV exports into one typed events table."""
    catalog, files = read_tables(spark, data_dir, "series_catalog", "series_files")
    events = ingest.ingest_exports(catalog, files, new_scratch_path(spark, "events"))[
        "events"
    ]
    return events.select(series_files.EVENT_COLUMNS)


def discover_series_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's time and value columns, data line count and whether it is in the catalog."""
    return series_files.describe_files(
        *read_tables(spark, data_dir, "series_files", "series_catalog")
    )


def quarantine_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export line rejected during ingestion, with the reason."""
    catalog, files = read_tables(spark, data_dir, "series_catalog", "series_files")
    return ingest.quarantine_export_lines(
        catalog, files, new_scratch_path(spark, "quarantine")
    )["quarantine"]


def series_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each catalogued series' event count, time range and whether its file exists."""
    catalog, files = read_tables(spark, data_dir, "series_catalog", "series_files")
    return series_files.build_load_report(
        catalog, files, series_files.parse_lines(catalog, files)
    )


def validate_property_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count embedded header rows, invalid values and duplicates in each of the listener's tables."""
    property_rows = read_table(spark, data_dir, "property_rows")
    return ingest.validate_property_tables(
        property_rows, new_scratch_path(spark, "validation")
    )["health"]


def notification_property_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties observed in notifications per entity type, including static and unexpected ones."""
    bodies = notifications.parse_bodies(
        use_all_cores(read_table(spark, data_dir, "notifications"), "notification_id")
    )
    return notifications.build_property_inventory(
        notifications.explode_properties(bodies)
    )


def parse_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entity id in the live feed into type, room and name, and count its updates."""
    return feed.entity_id_report(read_table(spark, data_dir, "readings"))


def replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global sequence numbers to the updates of all sites in event-time order."""
    readings = read_table(spark, data_dir, "readings")
    events = ingest.sequence_readings(readings, new_scratch_path(spark, "replay"))[
        "events"
    ]
    return events.select("update_id", "seq_no", "site_id", "observed_at")


def first_events_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's earliest events for a trial replay."""
    return feed.first_events(
        read_table(spark, data_dir, "readings"), TRIAL_REPLAY_EVENTS
    )


def reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and time ranges per site and property, per property, and in total."""
    return feed.profile_readings(read_table(spark, data_dir, "readings"))


def approx_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of entities and sites reporting each property, per day and overall."""
    return feed.fleet_coverage(read_table(spark, data_dir, "readings"))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of each property across all sites."""
    return feed.daily_quantiles(read_table(spark, data_dir, "readings"))
