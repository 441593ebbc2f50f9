"""Test that reruns overwrite tables at their canonical paths, preserve inputs and lose no data if interrupted."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_same_rows
from wattloom.plans import daily, serving, twin
from wattloom.plans.output import JobOutput
from wattloom.queries.daily_sql import REFRESH_DAILY_DATASET
from wattloom.sources import table_place
from wattloom.sources.tables import read_daily_csv, read_table

# Output table name -> (job, input table names). The first run reads only a subset of the first input.
JOBS = {
    "daily": (daily.build_daily_table, ["property_rows"]),
    "entities": (twin.bootstrap_twin, ["series_catalog", "series_files"]),
    "daily_csv": (daily.export_daily_csv, ["site_days"]),
    "predictions": (
        serving.backfill_predictions,
        ["site_days", "registries", "model_files", "fallback_defaults"],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_rerun_overwrites_table_at_canonical_path(spark, odd, tmp_path, name):
    def read_output():
        path = str(tmp_path / name)
        return (
            read_daily_csv(spark, path)
            if name == "daily_csv"
            else spark.read.parquet(path)
        )

    job, (first_input, *other_inputs) = JOBS[name][0], map(odd, JOBS[name][1])
    first_run_count = job(
        first_input.filter("site_id = 2"), *other_inputs, str(tmp_path)
    )[name].count()
    expected = job(first_input, *other_inputs, str(tmp_path))[name].toArrow()
    assert len(expected) > first_run_count and not list(tmp_path.glob("*.2"))
    assert_same_rows(read_output(), expected)


def test_failed_write_preserves_existing_table(spark, tmp_path):
    JobOutput(str(tmp_path)).write("ids", spark.range(2))
    with pytest.raises(SparkRuntimeException, match="on purpose"):
        JobOutput(str(tmp_path)).write(
            "ids",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('on purpose')) id"),
        )
    assert_same_rows(spark.read.parquet(str(tmp_path / "ids")), [(0,), (1,)])


@pytest.mark.parametrize(("moves_done", "rows_left"), [(0, 1), (1, 1), (2, 2)])
def test_next_run_recovers_from_interrupted_swap(
    spark, tmp_path, monkeypatch, moves_done, rows_left
):
    allowed_moves = iter(range(moves_done))
    original_move = table_place.move

    def move_or_raise(*args) -> None:
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    JobOutput(str(tmp_path)).write("ids", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table_place, "move", move_or_raise)
        JobOutput(str(tmp_path)).write("ids", spark.range(2))
    rerun = JobOutput(str(tmp_path))
    assert (
        rerun.place("ids").is_taken()
        and spark.read.parquet(rerun.path("ids")).count() == rows_left
    )
    assert rerun.write("ids", spark.range(3)).count() == 3
    assert len(list(tmp_path.glob("_replaced/ids/*"))) == rows_left
