"""Tests for listing, comparing and restoring table versions."""

from __future__ import annotations

import json
import math

import pytest

from tests.comparing import assert_same_rows
from wattloom import cli
from wattloom.operators.changes import changed_rows
from wattloom.plans import versions
from wattloom.plans.output import JobOutput
from wattloom.sources import table_place


@pytest.fixture
def three_runs(spark, tmp_path) -> str:
    """Return an output folder whose ``ids`` table was written three times, with one, two and then three rows."""
    for num_rows in 1, 2, 3:
        JobOutput(str(tmp_path)).write(
            "ids", spark.range(num_rows).selectExpr("id", f"id * {num_rows} AS value")
        )
    return str(tmp_path)


def test_changed_rows_reports_keys_and_changed_columns(spark):
    before = [
        (None, 1.0, "x", {"heater": 1.0}),
        (1, 0.1 + 0.2, None, {"fan": 2.0, "heater": 1.0}),
        (2, math.nan, "x", None),
        (3, None, "x", {"heater": 1.0, "fan": 2.0, "pump": 3.0}),
        (4, 1.0, "x", {}),
        (6, 1.0, "x", {}),
        (7, math.inf, "x", None),
    ]
    after = [
        (None, 2.0, "x", {"heater": 1.0}, None),
        (1, 0.3, None, {"heater": 1.0, "fan": 2.0}, None),
        (2, math.nan, "x", None, None),
        (3, 0.0, "X", {"heater": 1.5, "oven": 2.0, "pump": 3.0}, 5),
        (5, 1.0, "x", {}, None),
        *[(6, 1.0, "x", {}, None)] * 2,
        (7, -math.inf, "x", {"fan": 1.0}, None),
    ]
    schema = "key int, `a.mean` double, old string, cells map<string, double>"
    dfs = spark.createDataFrame(before, schema), spark.createDataFrame(
        after, f"{schema}, change int"
    )
    expected = [
        (None, "changed", ["a.mean"]),
        (3, "changed", ["a.mean", "change", "fan", "heater", "old", "oven"]),
        (4, "removed", None),
        (5, "added", None),
        (6, "repeated_key", None),
        (7, "changed", ["a.mean", "fan"]),
    ]
    assert_same_rows(changed_rows(*dfs, ["key"]), expected)


def test_changed_rows_handles_key_only_and_empty_tables(spark):
    changes_df = changed_rows(spark.range(2), spark.range(1, 3), ["id"])
    assert_same_rows(changes_df, [(0, "removed", None), (2, "added", None)])
    assert changed_rows(spark.range(0), spark.range(0), ["id"]).isEmpty()


def test_cli_compares_and_restores_versions(spark, three_runs, capsys):
    def run_cli(job: str, *options: str) -> dict:
        cli.main([job, "--output", three_runs, "--table-name", "ids", *options])
        return json.loads(capsys.readouterr().out)

    first, second = run_cli("list-versions")["versions"]
    report = run_cli("compare-versions", "--keys", "id")
    assert report == {
        "added_rows": 1,
        "removed_rows": 0,
        "changed_rows": 1,
        "repeated_key_rows": 0,
    }
    assert_same_rows(
        spark.read.parquet(f"{three_runs}/ids_changes"),
        [(1, "changed", ["value"]), (2, "added", None)],
    )

    retained = run_cli("restore-version", "--version", first)["versions"]
    assert (
        spark.read.parquet(f"{three_runs}/ids").count() == 1
        and retained[0] == second
        and len(retained) == 2
    )
    run_cli("restore-version")
    assert spark.read.parquet(f"{three_runs}/ids").count() == 3


def test_restore_rejects_unknown_versions(spark, three_runs):
    for table_name, version in (
        ("ids", "../../ids"),
        ("ids", "20250101T000000.000000Z"),
        ("other", None),
    ):
        with pytest.raises(FileNotFoundError, match="no such earlier version"):
            versions.restore_version(three_runs, table_name, version)
    assert spark.read.parquet(f"{three_runs}/ids").count() == 3


def test_interrupted_restore_preserves_all_versions(spark, three_runs, monkeypatch):
    def move_then_fail(*args) -> None:
        original_move(*args)
        raise InterruptedError

    original_move = table_place.move
    report_before = versions.list_versions(three_runs, "ids").report
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table_place, "move", move_then_fail)
        versions.restore_version(three_runs, "ids")
    assert versions.list_versions(three_runs, "ids").report == report_before
    assert spark.read.parquet(f"{three_runs}/ids").count() == 3
