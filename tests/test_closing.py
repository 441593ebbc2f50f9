"""Tests for finalizing daily windows with per-site watermarks and counting row outcomes in the progress log."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.comparing import assert_same_rows, run_sql, read_records
from wattloom.plans.daily import reconcile_days
from wattloom.queries import streams, streams_sql
from wattloom.streaming.closing import DAY_COLUMNS, DailyWindowFinalizer

ONE_DAY = timedelta(days=1)
FAR_FUTURE_TIME = datetime(2052, 3, 1, 12)


def march_noon(day: int) -> datetime:
    return datetime(2025, 3, day, 12)


def split_into_three_batches(rows: list[dict], arrival: str) -> list[list[dict]]:
    first = min(row[arrival] for row in rows)
    last = max(row[arrival] for row in rows)
    bounds = [first - 1, *(first + (last - first) * part // 3 for part in (1, 2, 3))]
    return [
        [row for row in rows if low < row[arrival] <= high]
        for low, high in zip(bounds, bounds[1:])
    ]


def reference_closing(batches: list[list[dict]]) -> tuple[list[tuple], list[list[str]]]:
    """Compute the expected closed days and row outcomes in plain Python, one site and date at a time."""
    event_clock = {}
    open_days = defaultdict(lambda: defaultdict(dict))
    closed_rows = []
    outcomes = []
    for batch in batches:
        outcomes.append([])
        for row in batch:
            site, day = row["site_id"], row["observed_at"].date()
            is_late = site in event_clock and day < event_clock[site] - ONE_DAY
            outcomes[-1].append(
                "skipped"
                if row["reading"] is None
                else "late" if is_late else "accepted"
            )
            if outcomes[-1][-1] == "accepted":
                open_days[site][day].setdefault(
                    (row["entity_id"], row["property_name"]), []
                ).append(row)
        for site, days in open_days.items():
            quorum_days = sorted(
                day for day in days if 2 * len(days[day]) > max(map(len, days.values()))
            )
            for day in sorted(days):
                if day in quorum_days[:-1] or (
                    day <= event_clock[site] + ONE_DAY
                    if site in event_clock
                    else day + ONE_DAY in days
                ):
                    event_clock[site] = max(day, event_clock.get(site, day))
            for day in [
                day
                for day in days
                if site in event_clock and day < event_clock[site] - ONE_DAY
            ]:
                for series_key, rows in days.pop(day).items():
                    latest = max(
                        rows, key=lambda row: (row["observed_at"], row["update_id"])
                    )
                    closed_rows.append(
                        (
                            site,
                            *series_key,
                            day,
                            latest["reading"],
                            latest["observed_at"],
                        )
                    )
    return closed_rows, outcomes


@pytest.fixture
def close(spark, table, tmp_path):
    """Return a helper mapping batches of ``(site, sensors, time)`` to late counts per batch and closed site-days."""

    def process_batches(*batches: list[tuple]) -> tuple[list[int], set[tuple]]:
        finalizer = DailyWindowFinalizer(spark, str(tmp_path), "1 day", max_jump_days=1)
        late_counts = []
        for batch_id, batch in enumerate(batches):
            rows = [
                (0, site, name, "Sensor", "p", 1.0, None, time)
                for site, names, time in batch
                for name in names
            ]
            late_counts.append(finalizer.add(table("readings", rows), batch_id)["late"])
        return late_counts, set(
            finalizer.closed.read().select("site_id", "obs_date").collect()
        )

    return process_batches


def test_watermark_is_per_site_and_ignores_far_future_timestamps(close):
    on_time = [(1, "abc", march_noon(day)) for day in (1, 2, 3)] + [
        (1, "a", FAR_FUTURE_TIME),
        (1, "a", FAR_FUTURE_TIME + ONE_DAY),
        (3, "a", FAR_FUTURE_TIME),
    ]
    delayed = [
        (2, "a", march_noon(1)),
        (3, "a", march_noon(1)),
        (1, "abc", march_noon(3)),
        (1, "b", march_noon(1)),
    ]
    assert close(on_time, delayed) == ([0, 1], {(1, date(2025, 3, 1))})


def test_watermark_advances_after_outage(close):
    first_batch, second_batch = (
        [(1, "abc", march_noon(day)) for day in days]
        for days in ((1, 2, 20), (2, 21, 22))
    )
    assert close(first_batch, second_batch) == (
        [0, 0],
        {(1, date(2025, 3, day)) for day in (1, 2, 20)},
    )


def test_closed_days_match_reference(spark, small_dir):
    expected, _ = reference_closing(
        split_into_three_batches(read_records(small_dir, "readings"), "update_id")
    )
    assert len({row[3] for row in expected}) >= 25
    assert_same_rows(streams.stream_closed_days(spark, small_dir), expected)


def test_reconciles_all_days_with_late_data(spark, table, tmp_path):
    on_time = [
        *((day, "a", march_noon(day)) for day in (1, 2, 3, 4, 5)),
        (6, "a", FAR_FUTURE_TIME),
        (7, "b", march_noon(5)),
    ]
    late = [
        (1, "a", march_noon(1)),
        (8, "a", march_noon(2)),
        (9, "a", march_noon(3) - ONE_DAY / 4),
        (10, "b", march_noon(1)),
    ]
    finalizer = DailyWindowFinalizer(spark, str(tmp_path))
    for batch_id, batch in enumerate([on_time, late]):
        rows = [
            (update_id, 1, name, "Sensor", "p", float(update_id), None, time)
            for update_id, name, time in batch
        ]
        finalizer.add(table("readings", rows), batch_id)
    result = reconcile_days(str(tmp_path), str(tmp_path))
    expected = [
        ("a", march_noon(1), 1.0, "closed", 1.0),
        ("a", march_noon(2), 8.0, "revised", 2.0),
        ("a", march_noon(3), 3.0, "closed", 3.0),
        ("a", march_noon(4), 4.0, "open", None),
        ("a", march_noon(5), 5.0, "open", None),
        ("a", FAR_FUTURE_TIME, 6.0, "held_back", None),
        ("b", march_noon(1), 10.0, "missed", None),
        ("b", march_noon(5), 7.0, "open", None),
    ]
    columns = "entity_id", "observed_at", "reading", "status", "emitted_reading"
    assert_same_rows(result["reconciled_days"].select(*columns), expected)
    assert result.report == {
        f"{status}_days": count
        for status, count in Counter(row[3] for row in expected).items()
    }


def test_reconciled_days_match_stream_without_watermark(spark, small_dir):
    reconciled_df = streams.reconcile_closed_days(spark, small_dir)
    assert_same_rows(
        reconciled_df.select(DAY_COLUMNS),
        run_sql(small_dir, streams_sql.STREAM_DAILY_LAST),
    )
    expected_emitted, _ = reference_closing(
        split_into_three_batches(read_records(small_dir, "readings"), "update_id")
    )
    emitted_df = reconciled_df.filter("status IN ('closed', 'revised')").select(
        *DAY_COLUMNS[:4], "emitted_reading"
    )
    assert_same_rows(emitted_df, [row[:5] for row in expected_emitted])


def test_progress_log_counts_row_outcomes_for_each_stream(spark, odd_dir):
    def twin_outcome(row: dict) -> str:
        is_known = (
            row["site_id"],
            row["entity_id"],
            row["property_name"],
        ) in known_keys
        return (
            "skipped"
            if row["reading"] is None
            else "accepted" if is_known else "failed"
        )

    def listener_outcome(row: dict) -> str:
        try:
            return (
                "accepted"
                if isinstance(json.loads(row["json_text"] or ""), dict)
                else "failed"
            )
        except ValueError:
            return "failed"

    entities = read_records(odd_dir, "twin_entities")
    known_keys = {
        (row["site_id"], row["entity_id"], attr["property_name"])
        for row in entities
        for attr in row["attrs"]
    }
    reading_batches = split_into_three_batches(
        read_records(odd_dir, "readings"), "update_id"
    )
    notification_batches = split_into_three_batches(
        read_records(odd_dir, "notifications"), "notification_id"
    )
    outcomes = {
        "closed_days": reference_closing(reading_batches)[1],
        "twin": [list(map(twin_outcome, batch)) for batch in reading_batches],
        "listener": [
            list(map(listener_outcome, batch)) for batch in notification_batches
        ],
    }
    expected = [
        (
            name,
            n,
            len(batch),
            *map(batch.count, ("accepted", "late", "failed", "skipped")),
            sum(map(len, batches[:n])),
        )
        for name, batches in outcomes.items()
        for n, batch in enumerate(batches, 1)
    ]
    assert Counter(outcomes["closed_days"][-1])["late"]
    assert_same_rows(streams.stream_progress_log(spark, odd_dir), expected)
