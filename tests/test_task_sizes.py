"""Tests that per-task data volume stays bounded, regardless of how well exports and events compress."""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from wattloom import runtime
from wattloom.kernels.documents import (
    DOCUMENTS_PER_BATCH,
    patch_registries,
    with_metrics,
)
from wattloom.plans import daily, ingest, twin
from wattloom.queries import daily_sql, ingest_sql, twin_sql
from wattloom.sources import series_files
from wattloom.streaming import feed
from wattloom.streaming.job import read_archive_stream

ROWS_PER_FILE = 200


@pytest.fixture
def file_lengths(monkeypatch, tmp_path):
    """Lower ``maxRecordsPerFile`` and return a function that lists a table's row count per file."""
    monkeypatch.setitem(
        runtime.SMALL_FILE_WRITE_OPTIONS, "maxRecordsPerFile", ROWS_PER_FILE
    )
    return lambda name: [
        pq.read_metadata(path).num_rows for path in (tmp_path / name).rglob("*.parquet")
    ]


def test_streamed_events_respect_max_records_per_file(
    spark, odd, odd_dir, tmp_path, file_lengths
):
    files_df = read_archive_stream(
        spark, f"{odd_dir}/series_files.parquet", "series_files", 2
    )
    job = feed.export_events(files_df, odd("series_catalog"), str(tmp_path))
    job.catch_up()
    assert max(file_lengths("events")) == ROWS_PER_FILE
    assert_same_rows(job.read(), run_sql(odd_dir, ingest_sql.INGEST_SERIES_FILES))


def test_replayed_events_respect_max_records_per_file(
    odd, odd_dir, tmp_path, file_lengths
):
    output = twin.replay_exports(
        odd("series_catalog"), odd("series_files"), odd("twin_entities"), str(tmp_path)
    )
    assert max(file_lengths("events")) == ROWS_PER_FILE
    assert_same_rows(output["state"], run_sql(odd_dir, twin_sql.REPLAY_FILES_INTO_TWIN))


def test_parse_partition_count_scales_with_input_size(spark, odd, odd_dir, monkeypatch):
    files_df = odd("series_files")
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    (text_bytes,) = files_df.selectExpr("sum(octet_length(csv_text))").first()
    monkeypatch.setattr(series_files, "_TEXT_BYTES_PER_TASK", text_bytes // num_tasks)
    events_df = series_files.events(
        series_files.parse_lines(odd("series_catalog"), files_df)
    )
    assert events_df.rdd.getNumPartitions() >= num_tasks
    assert_same_rows(events_df, run_sql(odd_dir, ingest_sql.INGEST_SERIES_FILES))


def test_initial_values_partition_count_scales_with_input_size(
    spark, odd, monkeypatch, capsys
):
    files_df = odd("series_files")
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    expected = series_files.initial_values(odd("series_catalog"), files_df).toArrow()
    (text_bytes,) = files_df.selectExpr("sum(octet_length(csv_text))").first()
    monkeypatch.setattr(series_files, "_TEXT_BYTES_PER_TASK", text_bytes // num_tasks)
    values_df = series_files.initial_values(odd("series_catalog"), files_df)
    values_df.explain()
    partition_counts = re.findall(
        r"file_path#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert max(map(int, partition_counts), default=0) >= num_tasks
    assert_same_rows(values_df, expected)


def test_notified_properties_respect_max_records_per_file(
    odd, odd_dir, tmp_path, file_lengths, monkeypatch
):
    monkeypatch.setitem(runtime.SMALL_FILE_WRITE_OPTIONS, "maxRecordsPerFile", 2)
    small_exports_df = odd("series_files").filter("length(csv_text) < 10000")
    inputs = (
        odd("series_catalog"),
        small_exports_df,
        odd("twin_entities"),
        odd("twin_subscriptions"),
    )
    output = daily.exports_to_daily_table(*inputs, str(tmp_path))
    assert max(file_lengths("properties")) == 2
    assert_same_rows(
        output["daily"], run_sql(odd_dir, daily_sql.FILES_TO_DAILY_DATASET)
    )


def test_patch_registries_splits_large_batches():
    json_text = json.dumps({"@graph": [{"type": "MLModel", "id": "m"}]})
    metrics = [json.dumps({"m": {"mae": n}}) for n in range(1_000)]
    batch = pa.record_batch(
        {
            "json_text": [json_text] * 1_000,
            "registry_id": range(1_000),
            "metrics_json": metrics,
        }
    )
    patched = list(patch_registries(iter([batch])))
    assert max(map(len, patched)) == DOCUMENTS_PER_BATCH
    expected = [
        (with_metrics(json_text, metrics_json), n)
        for n, metrics_json in enumerate(metrics)
    ]
    assert_same_rows(pa.Table.from_batches(patched), expected)


def test_ingested_events_respect_max_records_per_file(odd, tmp_path, file_lengths):
    report = ingest.ingest_exports(
        odd("series_catalog"), odd("series_files"), str(tmp_path)
    ).report
    assert (max(file_lengths("events")), sum(file_lengths("events"))) == (
        ROWS_PER_FILE,
        report["events"],
    )
