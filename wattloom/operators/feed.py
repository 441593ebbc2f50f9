"""Operators for the live feed of property updates, which may contain duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    dense_rank,
    grouping,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from wattloom.functions.dates import observed_date
from wattloom.functions.entity_ids import parse_entity_id
from wattloom.functions.projection import alias_columns
from wattloom.operators.ordering import (
    forward_fill,
    with_global_row_number,
    slice_groups,
)
from wattloom.vocabulary import STATE_COLUMNS

ENTITY_KEY = ["site_id", "entity_id"]
SERIES_KEY = [*ENTITY_KEY, "property_name"]
TIME_ORDER = ["observed_at", "update_id"]


def drop_null_readings(readings: DataFrame) -> DataFrame:
    """Drop rows with a null ``reading``."""
    return readings.filter(col("reading").isNotNull())


def deduplicate_updates(readings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate updates with a non-null reading, returning ``update_id`` and the given columns.

    Relies on redeliveries being exact duplicates.
    """
    return drop_null_readings(readings).select("update_id", *columns).distinct()


def get_latest_per_key(
    df: DataFrame, keys: list, order_by: list[str], *value_columns: str
) -> DataFrame:
    """Return the ``order_by`` columns and ``value_columns`` of the latest row for each key.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("latest")
    )
    return latest.select("*", "latest.*").drop("latest")


def entity_id_report(readings: DataFrame) -> DataFrame:
    """Report the parsed type, room and name and the distinct update count for each site and entity id."""
    counts = readings.groupBy(ENTITY_KEY).agg(
        count_distinct("update_id").alias("updates")
    )
    return counts.select(
        *ENTITY_KEY, *alias_columns(parse_entity_id(col("entity_id"))), "updates"
    )


def replay_sequence(readings: DataFrame) -> DataFrame:
    """Assign a global ``seq_no`` in event-time order to the distinct non-null updates of all sites."""
    return with_global_row_number(
        drop_null_readings(readings).distinct(), TIME_ORDER, "seq_no"
    )


def first_events(readings: DataFrame, limit: int) -> DataFrame:
    """Return each site's earliest updates. Spark applies ``limit`` per site and task before the shuffle."""
    event_columns = ["entity_id", "property_name", "reading", "observed_at"]
    # Duplicates share a dense rank, so they can be dropped after the limit.
    seq_no = dense_rank().over(Window.partitionBy("site_id").orderBy(TIME_ORDER))
    ranked = drop_null_readings(readings).select(
        "site_id", seq_no.alias("seq_no"), "update_id", *event_columns
    )
    return ranked.filter(col("seq_no") <= limit).distinct()


def profile_readings(readings: DataFrame) -> DataFrame:
    """Compute event counts and time ranges per site and property, per property, and overall."""
    event_time = when(col("reading").isNotNull(), col("observed_at")).alias(
        "event_time"
    )
    updates = readings.select(
        "update_id", "site_id", "property_name", event_time
    ).distinct()
    # A rollup of empty input has no grand total row. This all-null row guarantees one without affecting the counts.
    updates = updates.union(readings.sparkSession.sql("SELECT NULL, NULL, NULL, NULL"))
    grain = (
        when(grouping("property_name") == 1, "total")
        .when(grouping("site_id") == 1, "property")
        .otherwise("site_property")
    )
    aggregates = {
        "events": count("event_time"),
        "empty_updates": count("update_id") - count("event_time"),
        "first_at": F.min("event_time"),
        "last_at": F.max("event_time"),
    }
    totals = updates.rollup("property_name", "site_id").agg(
        grain.alias("grain"), *alias_columns(aggregates)
    )
    valid_totals = totals.filter("grain = 'total' OR property_name IS NOT NULL")
    return valid_totals.select("grain", "site_id", "property_name", *aggregates)


def state_history(readings: DataFrame) -> DataFrame:
    """Return each entity's state as of every update, with one forward-filled column per measured property."""
    updates = deduplicate_updates(readings, *SERIES_KEY, "observed_at", "reading")
    state_values = {
        column: when(col("property_name") == name, col("reading"))
        for name, column in STATE_COLUMNS.items()
    }
    histories = slice_groups(
        updates, ENTITY_KEY, TIME_ORDER, sizes=readings.groupBy(ENTITY_KEY).count()
    )
    states = forward_fill(histories, ENTITY_KEY, TIME_ORDER, state_values)
    return states.select("update_id", *ENTITY_KEY, "observed_at", *state_values)


def fleet_coverage(readings: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimate distinct reporting entities and sites per property, both daily and overall (null date)."""
    events = drop_null_readings(readings).select(
        "property_name",
        observed_date(),
        "site_id",
        xxhash64(*ENTITY_KEY).alias("entity"),
    )
    group_key = ["property_name", "obs_date"]
    return events.groupingSets([group_key, ["property_name"]], *group_key).agg(
        approx_count_distinct("entity", relative_error).alias("entities"),
        approx_count_distinct("site_id", relative_error).alias("sites"),
    )


def daily_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute exact count and range, and approximate quantiles (rank error ``1 / accuracy``), per property and day."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    daily_stats = (
        deduplicate_updates(readings, "property_name", "observed_at", "reading")
        .groupBy("property_name", observed_date())
        .agg(
            count("*").alias("events"),
            F.min("reading").alias("min_value"),
            percentile_approx("reading", list(probabilities.values()), accuracy).alias(
                "quantiles"
            ),
            F.max("reading").alias("max_value"),
        )
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(probabilities)
    )
    return daily_stats.select(
        "property_name", "obs_date", "events", "min_value", *quantiles, "max_value"
    )
