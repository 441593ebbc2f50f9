"""Tests for physical plan properties that matter at scale, and for code paths only large tables reach."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.brute_force import BruteForceReference
from tests.comparing import assert_same_rows, changed_settings, run_sql
from tests.odd_tables import KETTLE, model_node
from wattloom import runtime
from wattloom.operators import feed, lookup
from wattloom.operators.lineage import trace_dependencies
from wattloom.operators.model_catalog import bind_inputs
from wattloom.operators.subscriptions import watched_updates_with_state
from wattloom.queries import serving, streams, streams_sql, twin, twin_sql
from wattloom.sources import registries, series_files
from wattloom.sources.notifications import explode_properties, parse_bodies


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 4)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (twin.upsert_twin_state, twin_sql.UPSERT_TWIN_STATE),
        (streams.stream_outlier_alerts, streams_sql.STREAM_OUTLIER_ALERTS),
        (streams.stream_change_notifications, streams_sql.STREAM_CHANGE_NOTIFICATIONS),
    ],
    ids=["twin", "alerts", "notifications"],
)
def test_feed_queries_match_sql_without_broadcasts(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, sql))


@pytest.mark.usefixtures("no_broadcasts", "tiny_groups")
@pytest.mark.parametrize("name", ["request_fallback_log", "baseline_attributions"])
def test_serving_queries_match_brute_force_without_broadcasts(spark, odd_dir, name):
    assert_same_rows(
        getattr(serving, name)(spark, odd_dir),
        list(getattr(BruteForceReference(odd_dir), name)()),
    )


def test_first_events_pushes_limit_below_single_shuffle(odd, plan_of):
    _, before_shuffle = plan_of(feed.first_events(odd("readings"), 5)).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.usefixtures("no_broadcasts")
def test_small_files_are_shuffled_only_for_series_join(odd, plan_of, monkeypatch):
    monkeypatch.setattr(series_files, "use_all_cores", lambda scan, key: scan)
    plan = plan_of(series_files.parse_lines(odd("series_catalog"), odd("series_files")))
    small_files_plan, _ = plan.split("Exchange hashpartitioning(series_id")
    assert "Union" in small_files_plan and small_files_plan.count("Exchange") == 2


def test_window_column_count_does_not_grow_with_property_count(odd, table, plan_of):
    def count_window_columns(num_properties: int) -> int:
        rows = [
            (n, 1, KETTLE, "EnergyDevice", f"p{n}", 1.0, None, datetime(2025, 3, 1))
            for n in range(num_properties)
        ]
        return plan_of(
            watched_updates_with_state(
                table("readings", rows), odd("twin_subscriptions")
            )
        ).count("last(")

    assert count_window_columns(300) == count_window_columns(2) == 1


def test_parses_bodies_rejected_by_spark_json_parser(spark, table):
    def make_body(value: str) -> str:
        power = '"power": {"type": "Property", "value": 5, "unitCode": "W", "observedAt": "now"}'
        return (
            '{"data": [{"id": "e", '
            + power
            + ', "odd": {"type": "Property", "value": '
            + value
            + "}}]}"
        )

    bodies = [
        make_body('{"k": 1, "k": 2}'),
        make_body('"' + "x" * 21_000_000 + '"'),
        make_body("NaN"),
        make_body("1") + "{}",
    ]
    notifications_df = table(
        "notifications",
        [(n, 1, datetime(2025, 3, 1), body) for n, body in enumerate(bodies)],
    )
    with changed_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        actual_df = explode_properties(parse_bodies(notifications_df)).selectExpr(
            "notification_id",
            "entity_id",
            "property_name",
            "reading",
            "length(value_string)",
            "unit_code",
        )
        expected = [(n, "e", "power", 5.0, None, "W") for n in (0, 1)]
        expected += [
            (0, "e", "odd", None, None, None),
            (1, "e", "odd", None, 21_000_000, None),
        ]
        assert_same_rows(actual_df, expected)


def test_lowercasing_input_names_also_applies_to_defaults(spark, table):
    json_text = json.dumps(
        {"@graph": [model_node("Load", ["Fridge_power"], ["predicted_energy"])]}
    )
    with changed_settings(spark, {registries.LOWER_CASE_INPUTS_SETTING: "true"}):
        models_df = trace_dependencies(
            registries.parse_registries(
                table("registries", [(1, None, "main", json_text)])
            )
        )
        bound_df = bind_inputs(
            models_df,
            table("fallback_defaults", [("Fridge_power", None, 50.0)]),
            ("fridge_power",),
        )
    assert_same_rows(
        bound_df.select("input_name", "bound", "default_value"),
        [("fridge_power", True, 50.0)],
    )
