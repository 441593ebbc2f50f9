"""Tests for incremental tables: batch writes are idempotent, and I/O scales with the batch rather than the table."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, explode, lit

from tests.comparing import assert_same_rows, changed_settings, run_sql
from wattloom.plans.twin import TwinStore
from wattloom.queries import twin_sql
from wattloom.sources import batch_tables, journal
from wattloom.sources.batch_tables import (
    STATE_BUCKETS_SETTING,
    AppendTable,
    UpsertTable,
    partition_by_day,
    by_site,
)
from wattloom.sources.journal import Journal
from wattloom.sources.seen_ids import SeenIdStore


@pytest.fixture
def touched(monkeypatch) -> dict[str, list[str]]:
    """Record the paths the tables access, keyed by operation: ``probed`` (existence check), ``listed`` or ``read``."""
    paths = {"probed": [], "listed": [], "read": []}

    def spy_on(module, name: str, operation: str, extract_paths) -> None:
        original = getattr(module, name)

        def wrapper(spark, location, *args):
            result = original(spark, location, *args)
            paths[operation] += extract_paths(location, result)
            return result

        monkeypatch.setattr(module, name, wrapper)

    spy_on(journal, "exists", "probed", lambda location, _: [location])
    spy_on(batch_tables, "matching_paths", "listed", lambda _, matches: matches)
    spy_on(batch_tables, "_read", "read", lambda directories, _: directories)
    return paths


def test_append_is_idempotent_and_uncommitted_batches_are_not_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id, id_range in (0, (0, 2)), (1, (2, 3)), (1, (2, 9)), (2, (3, 4)):
        table.write(spark.range(*id_range), batch_id)
    (tmp_path / "batch_id=2" / "_SUCCESS").unlink()
    assert_same_rows(AppendTable(spark, str(tmp_path)).read(), [(0,), (1,), (2,)])
    table.write(spark.range(3, 5), 2)
    assert_same_rows(table.read(), [(n,) for n in range(5)])
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("id"), table.read())


def test_retry_completes_interrupted_batch_without_rewriting_published_partitions(
    spark, tmp_path, monkeypatch
):
    def move_then_fail(*args) -> None:
        original_move(*args)
        raise InterruptedError

    original_move = batch_tables.move
    df = spark.range(6).selectExpr("id", "concat('kind: ', id % 3) AS kind")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch_tables, "move", move_then_fail)
        batch_tables.append_partitioned_batch(df, str(tmp_path), "kind", 0)
    published_files = set(tmp_path.glob("kind=*/batch_id=0/*.parquet"))
    assert spark.read.parquet(str(tmp_path)).count() == 2
    for batch_id in 0, 0, 1:
        batch_tables.append_partitioned_batch(df, str(tmp_path), "kind", batch_id)
    assert published_files < set(tmp_path.glob("kind=*/batch_id=0/*.parquet"))
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("batch_id"), df.union(df))


def test_upsert_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["site_id"], by_site(spark), snapshot_every=2
    )
    for batch_id in 0, 1, 2, 2, 3:
        df = spark.range(batch_id, 5, numPartitions=1).selectExpr(
            "id AS site_id", f"nullif({batch_id}, 1) AS value"
        )
        table.upsert(df, batch_id)
    assert (tmp_path / "snapshots" / "batch_id=2").exists()
    assert_same_rows(table.read(), [(0, 0), (1, None), (2, 2), (3, 3), (4, 3)])
    assert_same_rows(table.look_up(df, before=3)[1], [(3, 2), (4, 2)])
    with changed_settings(spark, {STATE_BUCKETS_SETTING: "3"}), pytest.raises(
        ValueError, match="in 3 buckets"
    ):
        UpsertTable(spark, str(tmp_path), ["site_id"], by_site(spark))


@pytest.mark.parametrize(
    "layout", [lambda _: partition_by_day("day"), by_site], ids=["days", "buckets"]
)
def test_merge_reads_and_compacts_only_affected_partitions(
    spark, tmp_path, touched, layout
):
    def merge_batch(num_sites: int, batch_id: int) -> None:
        df = spark.range(num_sites, numPartitions=1).selectExpr(
            "id site_id", "date_from_unix_date(int(id)) day", "1 n"
        )
        counts.merge(
            df,
            batch_id,
            lambda partials: partials.groupBy("site_id", "day").agg(
                F.sum("n").alias("n")
            ),
        )

    counts = UpsertTable(
        spark, str(tmp_path), ["site_id", "day"], layout(spark), snapshot_every=2
    )
    merge_batch(9, 0)
    assert len(touched["read"]) > 3
    touched["read"].clear()
    for batch_id in 1, 2, 3:
        merge_batch(1, batch_id)
    (compacted_partition,) = tmp_path.glob("snapshots/*/part=*")
    assert {path.rpartition("/")[2] for path in touched["read"]} == {
        compacted_partition.name
    }
    assert_same_rows(
        counts.read().select("site_id", "n"),
        [(0, 4), *((site, 1) for site in range(1, 9))],
    )


def test_single_site_merge_does_not_read_other_buckets_or_entities(
    spark, odd, odd_dir, tmp_path, touched
):
    with changed_settings(spark, {STATE_BUCKETS_SETTING: "1000"}):
        TwinStore(odd("twin_entities"), str(tmp_path)).merge(
            odd("readings").filter("site_id = 2"), 1
        )
        touched["read"].clear()
        store = TwinStore(
            odd("twin_entities").filter("raise_error('read again') IS NULL"),
            str(tmp_path),
        )
        store.merge(odd("readings").filter("site_id = 1"), 2)
    buckets_read = {
        path.rpartition("/")[2] for path in touched["read"] if "/state/" in path
    }
    assert (
        len(buckets_read)
        == 1
        < len(list(tmp_path.glob("state/changes/batch_id=0/part=*")))
    )
    assert_same_rows(store.read(), run_sql(odd_dir, twin_sql.UPSERT_TWIN_STATE))


def test_seen_id_store_filters_only_recorded_ids_and_rejects_out_of_order_batches(
    spark, tmp_path
):
    def make_batch(ids: list[int]):
        return spark.range(1).select(
            explode(lit(ids).cast("array<long>")).alias("id"), lit(None).alias("at")
        )

    recorded_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    new_ids = [-65, -2, 1, 62, 127, 2**62]
    store = SeenIdStore(spark, str(tmp_path), "id", "at")
    store.record(make_batch(recorded_ids), 0)
    store.record(make_batch([]), 2)
    assert_same_rows(
        store.unseen(make_batch(recorded_ids + new_ids), before=3).select("id"),
        [(n,) for n in new_ids],
    )
    with pytest.raises(ValueError, match="too late"):
        store.is_done(1)


def test_file_operations_per_batch_do_not_grow_with_history(spark, tmp_path, touched):
    store = SeenIdStore(spark, str(tmp_path), "id", "at", fold_every=2)
    io_counts = []
    for batch_id in range(9):
        df = spark.range(20 * (batch_id + 1), numPartitions=1).selectExpr(
            "id", "DATE'2025-03-01' AS at"
        )
        counts_before = Counter(
            {operation: len(paths) for operation, paths in touched.items()}
        )
        store.record(store.unseen(df, before=batch_id), batch_id)
        io_counts.append(
            Counter({operation: len(paths) for operation, paths in touched.items()})
            - counts_before
        )
    assert io_counts[7:] == io_counts[1:3] and store.unseen(df, before=8).count() == 20
    assert spark.read.parquet(str(tmp_path / "snapshots" / "batch_id=8")).count() == 3


def test_commit_marker_size_does_not_grow_with_stored_partitions(spark, tmp_path):
    def make_batch(days: list[int], value: int):
        days_df = spark.range(1).select(
            explode(lit(days).cast("array<int>")).alias("n")
        )
        return days_df.withColumns(
            {"value": lit(value), "day": date_from_unix_date("n")}
        )

    batches = [list(range(-20, 100)), [99], [-1], [], [99, 100]]
    for batch_id, days in enumerate(batches):
        table = UpsertTable(spark, str(tmp_path), ["n"], partition_by_day("day"))
        table.upsert(make_batch(days, batch_id), batch_id)
    markers = Journal(spark, str(tmp_path / "markers"))
    assert [len(markers.last(before)["live"]) for before in range(1, 6)] == [
        120,
        4,
        20,
        0,
        5,
    ]
    latest_batch_by_day = {
        day: batch_id for batch_id, days in enumerate(batches) for day in days
    }
    assert_same_rows(table.read().drop("day"), list(latest_batch_by_day.items()))
    assert_same_rows(
        table.look_up(make_batch([-1, 40, 99, 999], 0), before=4)[1].drop("day"),
        [(-1, 2), (40, 0), (99, 1)],
    )


def test_journal_finds_latest_marker_with_few_existence_checks(
    spark, tmp_path, touched
):
    for i in range(500):
        (tmp_path / f"{i:010d}.json").write_text(f'{{"batch_id": {2 * i}}}')
    markers = Journal(spark, str(tmp_path))
    assert markers.last() == {"batch_id": 998} and len(touched["probed"]) < 40
    assert (
        markers.last(before=11) == {"batch_id": 10} and markers.last(before=0) is None
    )
    markers.append(999, note="new")
    assert markers.has(999) and Journal(spark, str(tmp_path)).last()["note"] == "new"
