"""Jobs that build, refresh, clean and export the daily table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    to_json,
    when,
)

from wattloom.operators import daily, outliers, own_columns
from wattloom.operators.daily import DAY_KEY
from wattloom.operators.feed import SERIES_KEY, drop_null_readings
from wattloom.operators.subscriptions import join_subscriptions, notified_values
from wattloom.operators.twin_state import stored_state
from wattloom.plans.output import JobOutput
from wattloom.plans.twin import classify_series, replay_series
from wattloom.runtime import SMALL_FILE_WRITE_OPTIONS, checkpoint
from wattloom.sources import property_tables
from wattloom.sources.batch_tables import UpsertTable, partition_by_day
from wattloom.sources.property_tables import PROPERTY_FOLDER, with_property_folder
from wattloom.sources.series_files import EVENT_ORDER
from wattloom.sources.tables import read_daily_csv
from wattloom.streaming.closing import DAY_STATUSES, DailyWindowFinalizer
from wattloom.vocabulary import MISSING_SENTINEL, CUSTOM_COLUMNS, VALUE_COLUMNS


def build_daily_table(
    property_rows: DataFrame,
    output: str,
    daily_means: bool = False,
    discover_columns: bool = False,
) -> JobOutput:
    """Aggregate the listener's tables into ``daily``, and write ``quarantine`` and ``sites_without_power``.

    Each entity contributes its last value of the day, or its daily mean if ``daily_means`` is set. With
    ``discover_columns``, each site gets a column per device name and room instead of the standard columns.
    The table is then sparse, with each site's columns stored in a map and described in ``column_names``.
    """
    out = JobOutput(output, property_rows)
    classified = property_tables.classify_rows(
        daily.filter_measured_properties(property_rows)
    )
    aggregate_daily = daily.mean_of_day if daily_means else daily.last_of_day
    totals = daily.subject_totals(
        aggregate_daily(property_tables.valid_rows(classified), "line_id")
    )

    with out.side_by_side() as write:
        if discover_columns:
            totals = checkpoint(totals)
            write_discovered_days(out, totals)
            daily_df = totals.withColumn("has_power", col("measure") == "power")
        else:
            daily_df = checkpoint(daily.pivot_daily_totals(totals))
            write(
                "daily",
                daily.filter_sites_with_power(daily_df),
                **daily_metrics(daily_df),
            )
        write(
            "quarantine",
            property_tables.filter_malformed_rows(classified),
            quarantined_rows=count("*"),
        )
        write(
            "sites_without_power",
            daily.sites_without_power(property_rows, daily_df),
            sites_without_power=count("*"),
        )
    out.warn_if(
        "sites_without_power", "%d sites have no power data and get no daily rows"
    )
    return out


def exports_to_daily_table(
    series_catalog: DataFrame,
    series_files: DataFrame,
    twin_entities: DataFrame,
    twin_subscriptions: DataFrame,
    output: str,
) -> JobOutput:
    """Run the full telemetry pipeline, writing the twin's ``state``, the notified ``properties`` and ``daily``."""
    classified = classify_series(series_catalog, twin_entities)
    with_stored_type = classified.withColumn("entity_type", col("stored_type"))
    subscribed = join_subscriptions(with_stored_type, twin_subscriptions, "left_semi")
    series = classified.join(
        subscribed.selectExpr("series_id", "true AS is_watched"), "series_id", "left"
    )
    out = JobOutput(
        output, series_catalog, series_files, twin_entities, twin_subscriptions
    )
    replay_series(
        out,
        series.fillna({"is_watched": False}),
        series_files,
        twin_entities,
        "is_watched",
    )

    accepted = out["events"].filter(col("outcome") == "accepted")
    notified = notified_values(stored_state(twin_entities), accepted, EVENT_ORDER)
    properties = out.write(
        "properties",
        with_property_folder(notified.dropna(subset=["reading", "observed_at"])),
        partition_by=PROPERTY_FOLDER,
        options=SMALL_FILE_WRITE_OPTIONS,
        property_rows=count("*"),
    )
    daily_df = daily.pivot_daily_totals(
        daily.subject_totals(
            daily.last_of_day(daily.filter_measured_properties(properties), "position")
        )
    )
    out.write(
        "daily", daily.filter_sites_with_power(daily_df), **daily_metrics(daily_df)
    )
    return out


def refresh_daily_table(readings: DataFrame, output: str, batch_id: int) -> JobOutput:
    """Upsert a numbered batch of readings into the stored daily table, recomputing the affected days."""
    out = JobOutput(output, readings)
    out.report["applied"] = DailyStore(readings.sparkSession, out.folder).merge(
        readings, batch_id
    )
    return out


def reconcile_days(closed_days: str, output: str) -> JobOutput:
    """Reconcile a stream's finalized days with its late-arriving rows, and add the days that are still open.

    ``closed_days`` is the output folder of the stream, which may still be running. ``reconciled_days`` holds the
    actual last reading per series and day, partitioned by status so consumers can read only the corrections.
    """
    reconciled = DailyWindowFinalizer(SparkSession.active(), closed_days).reconciled()
    out = JobOutput(output, reconciled)
    metrics = {
        f"{status}_days": count_if(col("status") == status) for status in DAY_STATUSES
    }
    out.write("reconciled_days", reconciled, partition_by="status", **metrics)
    out.warn_if(
        "held_back_days", "%d daily values bear a date that their site hasn't reached"
    )
    return out


def clean_daily_table(
    site_days: DataFrame, output: str, ignore_missing: bool = False
) -> JobOutput:
    """Write the days without power outliers to ``cleaned``, plus an ``outlier_summary`` per site and column.

    The input format is preserved: either wide, including any device and room columns, or sparse.
    """
    out = JobOutput(output, site_days)
    if own_columns.is_sparse(site_days):
        cells = own_columns.sparse_to_long(site_days)
        flagged = checkpoint(
            outliers.flag_outlier_cells(cells, ignore_missing=ignore_missing)
        )
        cleaned = own_columns.long_to_sparse(
            outliers.drop_outlier_day_cells(cells, flagged)
        )
        summary = outliers.cell_summary(flagged)
    else:
        flagged = outliers.flag_outlier_days(site_days, ignore_missing=ignore_missing)
        cleaned = outliers.drop_outlier_days(flagged)
        summary = outliers.column_summary(flagged)
    rows_checked = coalesce(
        F.sum(when(col("column_name") == "total_power", col("days"))), lit(0)
    )
    with out.side_by_side() as write:
        write("cleaned", cleaned, rows_kept=count("*"))
        write("outlier_summary", summary, rows=rows_checked, outliers=F.sum("outliers"))
    row_count = out.report.get("rows", 0)
    removed_count = row_count - out.report.get("rows_kept", 0)
    out.report.update(
        rows_removed=removed_count,
        lost_pct=100 * removed_count / row_count if row_count else 0.0,
    )
    return out


def widen_site(site_days: DataFrame, output: str, site_id: int) -> JobOutput:
    """Write one site of a sparse daily table to ``site_daily`` in wide format, with a column per device and room."""
    out = JobOutput(output, site_days)
    out.write(
        "site_daily", own_columns.sparse_to_wide(site_days, [site_id]), days=count("*")
    )
    return out


def export_daily_csv(site_days: DataFrame, output: str) -> JobOutput:
    """Export all columns of the daily table to the ``daily_csv`` folder as CSV with headers.

    Missing values are written as -1. Columns a site doesn't have stay empty, and a sparse table's map becomes JSON.
    """
    out = JobOutput(output, site_days)
    if own_columns.is_sparse(site_days):
        site_days = site_days.withColumn(CUSTOM_COLUMNS, to_json(CUSTOM_COLUMNS))
    elif set(daily.value_columns(site_days)) == set(VALUE_COLUMNS):
        site_days = site_days.fillna(MISSING_SENTINEL, list(VALUE_COLUMNS))
    with out.place("daily_csv").replacing() as staging_path:
        site_days.write.csv(staging_path, header=True, escape='"')
    out.tables["daily_csv"] = read_daily_csv(
        site_days.sparkSession, out.path("daily_csv")
    )
    return out


def write_discovered_days(
    out: JobOutput, totals: DataFrame, *, all_sites: bool = False
) -> DataFrame:
    """Write the sparse ``daily`` table and ``column_names`` from materialized subject totals, and return ``daily``."""
    daily_df = own_columns.build_sparse_days(totals, all_sites=all_sites)
    with out.side_by_side() as write:
        write("daily", daily_df, days=count("*"), cells=F.sum(size(CUSTOM_COLUMNS)))
        write("column_names", own_columns.column_names(totals))
    return out["daily"]


def daily_metrics(daily_df: DataFrame) -> dict[str, Column]:
    """Return the metrics for a daily table: its row count and the number of cells holding the -1 sentinel."""
    value_columns = [
        name for name in daily.value_columns(daily_df) if name != "total_power"
    ]
    return {
        "days": count("*"),
        "filled_cells": F.sum(daily.missing_cells(value_columns)),
    }


class DailyStore:
    """A daily table updated incrementally from batches of readings, including late rows and corrections.

    Alongside the wide ``days`` table, it stores each entity's last value per day to recompute affected days.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._entity_days = UpsertTable(
            spark,
            f"{folder}/entity_days",
            [*SERIES_KEY, "obs_date"],
            partition_by_day("obs_date"),
        )
        self.days = UpsertTable(
            spark, f"{folder}/daily", DAY_KEY, partition_by_day("obs_date")
        )

    def merge(self, readings: DataFrame, batch_id: int) -> bool:
        """Upsert a batch, reading and writing only the affected days. Return False if it was already applied."""
        if self.days.is_done(batch_id):
            return False
        get_last_values = partial(daily.last_of_day, arrival="update_id")
        entity_days = self._entity_days.merge(
            daily.filter_measured_properties(drop_null_readings(readings)),
            batch_id,
            get_last_values,
            by=DAY_KEY,
        )
        self.days.upsert(
            daily.pivot_daily_totals(daily.subject_totals(entity_days)).drop(
                "has_power"
            ),
            batch_id,
        )
        return True
