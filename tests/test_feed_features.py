"""Tests for point-in-time correctness: features use only readings observed at or before the request time."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tests.comparing import assert_same_rows
from tests.odd_tables import KETTLE
from wattloom.operators.feed_features import with_features_from_feed

NOON = datetime(2025, 3, 30, 12)
INSTANT = timedelta(microseconds=1)
DAY = timedelta(days=1)


def test_features_handle_partial_days_corrections_and_long_gaps(table):
    updates = [(10.0 * days_ago, NOON - days_ago * DAY) for days_ago in range(1, 10)]
    updates += [(1.0, NOON), (2.0, NOON), (-1.0, NOON + INSTANT), (None, NOON + DAY)]
    readings = [
        (n, 1, KETTLE, "EnergyDevice", "activePower", value, None, ts)
        for n, (value, ts) in enumerate(updates)
    ]
    cases = [
        (1, NOON - 99 * DAY),
        (2, NOON),
        (1, NOON - INSTANT),
        (1, NOON),
        (1, NOON),
        (1, NOON + 99 * DAY),
    ]
    request_rows = [
        {"request_id": n, "site_id": site, "requested_at": ts}
        for n, (site, ts) in enumerate(cases)
    ]
    requests_df = table("prediction_requests", request_rows).select(*request_rows[0])
    features_df = with_features_from_feed(requests_df, table("readings", readings * 2))
    expected = [
        *((n, None, None, None, None, 20) for n in (0, 1)),
        (2, date(2025, 3, 29), 10.0, 80.0, 20.0, 15),
        *((n, date(2025, 3, 30), 2.0, 70.0, 32 / 3, 15) for n in (3, 4)),
        (5, date(2025, 3, 30), None, 70.0, None, 18),
    ]
    columns = (
        "request_id",
        "feature_date",
        "kettle_power",
        "power_lag7",
        "power_rolling_3d",
        "missing_features",
    )
    assert_same_rows(features_df.select(*columns), expected)
