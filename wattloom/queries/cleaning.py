"""Queries that detect and remove outliers in the power columns of the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import outliers, own_columns
from wattloom.plans.daily import build_daily_table, clean_daily_table
from wattloom.runtime import new_scratch_path
from wattloom.sources.tables import read_table

TOP_COLUMNS = 5


def remove_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop days on which any power column is more than three standard deviations from its mean."""
    return clean_daily_table(
        read_table(spark, data_dir, "site_days"), new_scratch_path(spark, "cleaning")
    )["cleaned"]


def clean_discovered_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's discovered daily columns in long format, excluding days with an outlier for any device."""
    output_dir = new_scratch_path(spark, "cleaning")
    daily_output = build_daily_table(
        read_table(spark, data_dir, "property_rows"), output_dir, discover_columns=True
    )
    return own_columns.sparse_to_long(
        clean_daily_table(daily_output["daily"], output_dir)["cleaned"]
    )


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every power outlier with its lower and upper bounds."""
    return outliers.outlier_values(_load_flagged_days(spark, data_dir))


def outlier_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare statistics per site and power column before and after removing outlier days."""
    return outliers.compare_cleaning_stats(_load_flagged_days(spark, data_dir))


def outlier_top_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power columns with the most outliers for each site."""
    return outliers.top_outlier_columns(
        _load_flagged_days(spark, data_dir), TOP_COLUMNS
    )


def outlier_days_ignoring_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's outlier status with and without the -1 missing-value sentinel in the statistics."""
    return outliers.compare_missing_value_handling(
        read_table(spark, data_dir, "site_days")
    )


def _load_flagged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.flag_outlier_days(read_table(spark, data_dir, "site_days"))
