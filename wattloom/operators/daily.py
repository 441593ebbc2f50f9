"""Aggregate time series to one value per entity and day, then pivot to one wide row per site and day."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from wattloom.functions.dates import calendar_columns, observed_date
from wattloom.functions.entity_ids import parse_entity_id
from wattloom.functions.lookups import look_up
from wattloom.functions.numeric import sample_std
from wattloom.functions.projection import alias_columns, with_columns_once
from wattloom.operators.feed import SERIES_KEY, get_latest_per_key, drop_null_readings
from wattloom.vocabulary import (
    CLIMATE_MEASURES,
    DEVICE_NAMES,
    MEASURES,
    MISSING_SENTINEL,
    CUSTOM_COLUMNS,
    ROOM_NAMES,
    VALUE_COLUMNS,
)

DAY_KEY = ["site_id", "obs_date"]

# Maps measure -> subject -> column name. The subject is a device name for power and a room for other measures.
STANDARD_LAYOUT = {
    measure: {
        name: f"{name.lower()}_{measure}"
        for name in (DEVICE_NAMES if measure == "power" else ROOM_NAMES)
    }
    for measure in MEASURES.values()
}


def filter_measured_properties(rows: DataFrame) -> DataFrame:
    """Filter to the properties included in the daily table."""
    return rows.filter(col("property_name").isin(list(MEASURES)))


def last_of_day(rows: DataFrame, arrival: str) -> DataFrame:
    """Return the latest ``reading`` per entity, property and day, breaking ties by the highest ``arrival``."""
    return get_latest_per_key(
        rows, [*SERIES_KEY, observed_date()], ["observed_at", arrival], "reading"
    )


def mean_of_day(rows: DataFrame, arrival: str) -> DataFrame:
    """Return the mean ``reading`` per entity, property and day, deduplicating timestamps by latest ``arrival``."""
    deduplicated = rows.groupBy(*SERIES_KEY, "observed_at").agg(
        max_by("reading", arrival).alias("reading")
    )
    return deduplicated.groupBy(*SERIES_KEY, observed_date()).agg(
        avg("reading").alias("reading")
    )


def subject_totals(entity_days: DataFrame, day_key: list[str] = DAY_KEY) -> DataFrame:
    """Count and sum the daily entity values per site, day, measure and subject."""
    id_parts = parse_entity_id(col("entity_id"))
    measure = look_up(MEASURES, col("property_name"))
    subject = when(measure == "power", id_parts["id_name"]).otherwise(
        id_parts["id_room"]
    )
    return (
        filter_measured_properties(entity_days)
        .groupBy(*day_key, measure.alias("measure"), subject.alias("subject"))
        .agg(count("*").alias("entities"), F.sum("reading").alias("total"))
    )


def feed_totals(readings: DataFrame) -> DataFrame:
    """Compute :func:`subject_totals` for the live feed from each entity's last reading of the day."""
    return subject_totals(
        last_of_day(
            filter_measured_properties(drop_null_readings(readings)), "update_id"
        )
    )


def subject_means(totals: DataFrame) -> DataFrame:
    """Return each subject's mean along with the site mean, which is weighted by entity count."""
    join_key = [*DAY_KEY, "measure"]
    site_means = totals.groupBy(join_key).agg(
        (F.sum("total") / F.sum("entities")).alias("site_mean")
    )
    mean = (col("total") / col("entities")).alias("mean_value")
    return totals.join(site_means, join_key).select(
        *join_key, "subject", "entities", mean, "site_mean"
    )


def pivot_daily_totals(totals: DataFrame, day_key: list[str] = DAY_KEY) -> DataFrame:
    """Pivot :func:`subject_totals` to one row per site and day, filling missing values with -1.

    ``total_power`` sums the means of all device names, including those without a column. The extra
    ``has_power`` column distinguishes a day with no power data from one on which all devices were idle.
    """
    mean = col("total") / col("entities")

    def sum_for_measure(measure: str, value: Column) -> Column:
        return F.sum(when(col("measure") == measure, value))

    # Collect each day's available means into a map so the aggregation doesn't grow with the number of columns.
    key = concat_ws("/", "measure", "subject")
    pivot_keys = [
        f"{measure}/{subject}"
        for measure, columns in STANDARD_LAYOUT.items()
        for subject in columns
    ]
    aggregates = {
        "means": map_from_entries(
            collect_list(when(key.isin(pivot_keys), struct(key, mean)))
        ),
        "power": sum_for_measure("power", mean),
    }
    projection, positions = [], itertools.count()
    for measure, columns in STANDARD_LAYOUT.items():
        projection += [
            f"coalesce(cells[{next(positions)}], {MISSING_SENTINEL}) AS `{name}`"
            for name in columns.values()
        ]
        if measure in CLIMATE_MEASURES:
            aggregates[measure] = sum_for_measure(
                measure, col("total")
            ) / sum_for_measure(measure, col("entities"))
            projection.append(
                f"coalesce({measure}, {MISSING_SENTINEL}) AS avg_{measure}"
            )

    cells = transform(
        lit(pivot_keys).cast("array<string>"), lambda pivot_key: col("means")[pivot_key]
    )
    calendar = calendar_columns(col("obs_date"))
    return (
        with_columns_once(
            totals.groupBy(day_key).agg(*alias_columns(aggregates)), cells=cells
        )
        .withColumns(
            calendar
            | {
                "total_power": coalesce("power", lit(0.0)),
                "has_power": isnotnull("power"),
            }
        )
        .selectExpr(*day_key, *projection, *calendar, "total_power", "has_power")
    )


def filter_sites_with_power(pivoted_df: DataFrame) -> DataFrame:
    """Filter pivoted daily rows to sites that have power data on at least one day."""
    site_has_power = F.max("has_power").over(Window.partitionBy("site_id"))
    return (
        pivoted_df.withColumn("has_power", site_has_power)
        .filter("has_power")
        .drop("has_power")
    )


def sites_without_power(site_rows: DataFrame, pivoted_df: DataFrame) -> DataFrame:
    """Return the sites in ``site_rows`` that have no pivoted daily row with power data."""
    sites_with_power = pivoted_df.filter("has_power").select("site_id").distinct()
    return (
        site_rows.select("site_id")
        .distinct()
        .join(sites_with_power, "site_id", "left_anti")
    )


def value_columns(daily_df: DataFrame) -> list[str]:
    """Return the measurement (double) columns of a daily table with any device and room layout."""
    return [name for name, dtype in daily_df.dtypes if dtype == "double"]


def missing_as_null(daily_df: DataFrame) -> DataFrame:
    """Replace the -1 sentinel with null in the value columns and the custom column map, if present.

    Absent standard columns are populated from that map, defaulting to null.
    """
    cleaned_df, custom_map = daily_df.replace(
        MISSING_SENTINEL, None, value_columns(daily_df)
    ), lit(None).cast("map<string, double>")
    if CUSTOM_COLUMNS in daily_df.columns:
        custom_map = col(CUSTOM_COLUMNS)
        cleaned_map = transform_values(
            custom_map, lambda _, value: when(value != MISSING_SENTINEL, value)
        )
        cleaned_df = cleaned_df.withColumn(CUSTOM_COLUMNS, cleaned_map)
    return cleaned_df.withColumns(
        {
            name: custom_map[name]
            for name in VALUE_COLUMNS
            if name not in daily_df.columns
        }
    )


def missing_cells(columns: list[str] | tuple[str, ...] = VALUE_COLUMNS) -> Column:
    """Count how many of the given columns hold the -1 sentinel in each daily row."""
    cells = expr(f"array({', '.join(f'`{name}`' for name in columns)})")
    return len(columns) - size(array_remove(cells, MISSING_SENTINEL))


def column_profile(daily_df: DataFrame) -> DataFrame:
    """Profile each value column per site: missing days, statistics of valid values, and mean including sentinels."""
    valid_value = nullif(col("value"), lit(MISSING_SENTINEL))
    return (
        daily_df.unpivot("site_id", list(VALUE_COLUMNS), "column_name", "value")
        .groupBy("site_id", "column_name")
        .agg(
            count("*").alias("days"),
            count_if(valid_value.isNull()).alias("missing_days"),
            avg(valid_value).alias("mean_value"),
            sample_std(valid_value).alias("std_value"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            avg("value").alias("filled_mean"),
        )
    )


def summarize_coverage(rows: DataFrame) -> DataFrame:
    """Summarise the entities, days, rooms and names that time series rows cover per site and property."""
    id_parts = parse_entity_id(col("entity_id"))
    group_key = ["site_id", "property_name"]
    # In a single pass, grouping sets give each group one row per entity (null date) and one per date (null entity).
    grouped = (
        rows.select(*SERIES_KEY, observed_date())
        .groupingSets(
            [[*group_key, "entity_id"], [*group_key, "obs_date"]],
            *group_key,
            "entity_id",
            "obs_date",
        )
        .count()
    )

    def collect_distinct_parts(name: str) -> Column:
        return sort_array(
            collect_set(when(col("entity_id").isNotNull(), id_parts[name]))
        )

    return grouped.groupBy(group_key).agg(
        count("entity_id").alias("entities"),
        count("obs_date").alias("days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        collect_distinct_parts("id_room").alias("rooms"),
        collect_distinct_parts("id_name").alias("id_names"),
    )
