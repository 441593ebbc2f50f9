"""Point-in-time request features from the live feed. Readings observed after the request time are never used.

Requests are never joined directly to readings. Completed days come from regular daily rows, shared by all requests
on the same date. For the partial day, request times are unioned with each series' readings and forward-filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnull,
    last,
    lead,
    lit,
    struct,
)

from wattloom.functions.dates import observed_date
from wattloom.functions.numeric import sum_columns
from wattloom.operators import daily
from wattloom.operators.daily import DAY_KEY
from wattloom.operators.features import HISTORY_ROWS, with_history_features
from wattloom.operators.feed import SERIES_KEY, drop_null_readings
from wattloom.operators.lookup import USES, LookupTable
from wattloom.operators.ordering import forward_fill, slice_groups
from wattloom.runtime import checkpoint, prepare_lookup_table
from wattloom.vocabulary import REQUEST_FEATURES, VALUE_COLUMNS

# Includes the request count so that hot keys can be detected when features are joined back to the requests.
_AS_OF_COLUMNS = ["site_id", "requested_at", USES]


def with_features_from_feed(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the site's latest daily features as of ``requested_at`` to each request, replacing any existing ones.

    The source day, given in ``feature_date``, may be partial or stale. Readings are matched by event time, however
    late they arrived. If none match, all features count as ``missing_features`` and the date is null.
    """
    measurements = daily.filter_measured_properties(drop_null_readings(readings))
    entity_days = checkpoint(daily.last_of_day(measurements, "update_id"))
    request_counts = requests.groupBy("site_id", "requested_at").agg(
        count("*").alias(USES)
    )
    request_times = checkpoint(
        request_counts.withColumn("obs_date", col("requested_at").cast("date"))
    )

    recent_days = _completed_days(request_times, entity_days).union(
        _partial_days(request_times, entity_days, measurements)
    )
    is_latest = (
        lead("obs_date")
        .over(Window.partitionBy(_AS_OF_COLUMNS).orderBy("obs_date"))
        .isNull()
    )
    latest = (
        with_history_features(daily.missing_as_null(recent_days), _AS_OF_COLUMNS)
        .withColumn("is_latest", is_latest)
        .filter("is_latest")
    )
    features = latest.select(
        *_AS_OF_COLUMNS, col("obs_date").alias("feature_date"), *REQUEST_FEATURES
    )
    enriched = LookupTable(features, "site_id", "requested_at").attach_to(
        requests.drop(*daily.value_columns(requests))
    )
    return enriched.withColumn(
        "missing_features",
        sum_columns(isnull(name).cast("int") for name in REQUEST_FEATURES),
    )


def _completed_days(request_times: DataFrame, entity_days: DataFrame) -> DataFrame:
    """For each request time, return the site's last ``HISTORY_ROWS`` daily rows before the request date."""
    window = Window.partitionBy("site_id").orderBy("obs_date")
    daily_df = daily.pivot_daily_totals(daily.subject_totals(entity_days))
    daily_df = daily_df.select(
        *DAY_KEY, struct("obs_date", *VALUE_COLUMNS).alias("day")
    )
    trailing_rows = collect_list("day").over(window.rowsBetween(1 - HISTORY_ROWS, 0))
    histories = daily_df.select(*DAY_KEY, trailing_rows.alias("days"))
    prior_history = last("days", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    request_dates = request_times.groupBy(DAY_KEY).agg(count("*").alias(USES))
    history_lookup = (
        request_dates.join(histories, DAY_KEY, "full")
        .withColumn("days", prior_history)
        .dropna()
    )
    return (
        LookupTable(history_lookup, *DAY_KEY)
        .attach_to(request_times)
        .select(*_AS_OF_COLUMNS, inline("days"))
    )


def _partial_days(
    request_times: DataFrame, entity_days: DataFrame, measurements: DataFrame
) -> DataFrame:
    """For each request time, build a daily row from that date's readings up to that time, if there are any."""
    key = [*SERIES_KEY, "obs_date"]
    order_by = ["observed_at", "is_question", "update_id"]
    request_dates = prepare_lookup_table(request_times.select(DAY_KEY).distinct())
    series = prepare_lookup_table(
        entity_days.select(key).join(request_dates, DAY_KEY, "left_semi")
    )
    probe_columns = {"observed_at": col("requested_at"), "is_question": lit(True)}
    probes = request_times.join(series, DAY_KEY).withColumns(probe_columns)
    readings = measurements.select(
        *SERIES_KEY, observed_date(), "observed_at", "update_id", "reading"
    )
    readings = readings.join(request_dates, DAY_KEY, "left_semi").withColumn(
        "is_question", lit(False)
    )

    timelines = slice_groups(
        probes.unionByName(readings, allowMissingColumns=True), key, order_by
    )
    filled = forward_fill(timelines, key, order_by, {"reading": col("reading")}).filter(
        "is_question"
    )
    day_key = [*_AS_OF_COLUMNS, "obs_date"]
    return daily.pivot_daily_totals(
        daily.subject_totals(drop_null_readings(filled), day_key), day_key
    ).select(*day_key, *VALUE_COLUMNS)
