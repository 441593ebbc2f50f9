"""Test that jobs avoid unnecessary shuffles and materialization of wide rows."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, changed_settings
from tests.odd_tables import KETTLE
from wattloom import runtime
from wattloom.operators import twin_state
from wattloom.operators.feed import SERIES_KEY
from wattloom.operators.model_catalog import attach_model_files, bind_models
from wattloom.operators.subscriptions import watched_updates_with_state
from wattloom.plans.twin import TwinStore
from wattloom.sources.batch_tables import UpsertTable, partition_by_day
from wattloom.sources.registries import parse_registries
from wattloom.sources.seen_ids import SeenIdStore
from wattloom.streaming.closing import DailyWindowFinalizer


@pytest.fixture
def shuffles_of(spark, capsys):
    """Return a function that counts the shuffles containing a column, with automatic broadcast joins disabled."""

    def count_shuffles(df, column: str) -> int:
        with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.select("*").explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return sum(f"{column}#" in columns for columns in exchange_inputs)

    return count_shuffles


def interleaved_readings(num_rows: int) -> list[tuple]:
    return [
        (n, 1, KETTLE, "EnergyDevice", f"p{n % 3}", 1.0, None, datetime(2025, 3, 1))
        for n in range(num_rows)
    ]


def test_narrow_entity_state_is_built_without_extra_shuffle(odd, table, shuffles_of):
    states_df = watched_updates_with_state(
        table("readings", interleaved_readings(30)), odd("twin_subscriptions")
    )
    assert (shuffles_of(states_df, "asked"), shuffles_of(states_df, "update_id")) == (
        0,
        1,
    )


@pytest.mark.parametrize(
    ("first", "limit"), [(50, 100), (45, 100), (0, 30)], ids=["none", "few", "many"]
)
def test_deduplicating_against_seen_ids_does_not_shuffle_batch(
    spark, tmp_path, monkeypatch, shuffles_of, first, limit
):
    def make_batch(*range_args: int):
        return spark.range(*range_args).selectExpr(
            "100 * id AS id", "DATE'2025-03-01' AS at", "string(id) AS payload"
        )

    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", limit)
    seen_ids = SeenIdStore(spark, str(tmp_path), "id", "at")
    seen_ids.record(make_batch(50), 0)
    unseen_df = seen_ids.unseen(make_batch(first, 100, 5), before=1)
    assert shuffles_of(unseen_df, "payload") == 0
    assert_same_rows(unseen_df, make_batch(50, 100, 5))


def test_daily_window_finalizer_does_not_checkpoint_full_batch(
    spark, table, tmp_path, monkeypatch
):
    checkpoints = []
    original_checkpoint = runtime.checkpoint
    monkeypatch.setattr(
        runtime,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    counts = DailyWindowFinalizer(spark, str(tmp_path)).add(
        table("readings", interleaved_readings(90)), 0
    )
    assert counts["accepted"] == 90 and max(df.count() for df in checkpoints) <= 3


def test_upsert_reaggregates_only_previously_stored_days(spark, tmp_path):
    def sum_counts(partials_df):
        input_counts.append(partials_df.count())
        return partials_df.groupBy("site_id", "day").agg(F.sum("n").alias("n"))

    input_counts = []
    upsert_table = UpsertTable(
        spark, str(tmp_path), ["site_id", "day"], partition_by_day("day")
    )
    for batch_id, day_range in enumerate([(0, 3), (2, 8)]):
        batch_df = spark.range(*day_range).selectExpr(
            "id site_id", "date_from_unix_date(int(id)) day", "1 n"
        )
        upsert_table.merge(batch_df, batch_id, sum_counts)
    assert input_counts == [3, 6, 2]
    assert_same_rows(
        upsert_table.read_merged().drop("day"),
        [(site, 2 if site == 2 else 1) for site in range(8)],
    )


def test_twin_merge_stages_deduplicated_updates_sorted_by_series(
    spark, odd, table, tmp_path, monkeypatch
):
    staged_dfs = []
    original_net_changes = twin_state.net_changes
    monkeypatch.setattr(
        twin_state,
        "net_changes",
        lambda df, order: staged_dfs.append(df) or original_net_changes(df, order),
    )
    TwinStore(odd("twin_entities"), str(tmp_path)).merge(
        table("readings", interleaved_readings(90) * 2), 1
    )
    staged_rows = (
        staged_dfs[0]
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .select(*SERIES_KEY, "update_id")
        .collect()
    )
    assert len(staged_rows) == 90 and staged_rows == sorted(staged_rows)


def test_model_file_join_shuffles_forests_once(odd, shuffles_of):
    models_df = bind_models(
        parse_registries(odd("registries")), odd("fallback_defaults"), ("fridge_power",)
    )
    assert shuffles_of(attach_model_files(models_df, odd("model_files")), "trees") == 1
