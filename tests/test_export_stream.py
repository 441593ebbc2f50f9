"""Tests for streaming CSV exports from a directory, including files too large for a single task."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_same_rows,
    changed_settings,
    to_records,
    run_sql,
    read_records,
)
from tests.odd_tables import write_file
from wattloom.queries import ingest_sql
from wattloom.sources import csv_pieces, series_files
from wattloom.streaming import feed
from wattloom.streaming.progress import ProgressLog


@pytest.fixture(autouse=True)
def small_ranges(spark, monkeypatch):
    monkeypatch.setattr(series_files, "WHOLE_FILE_BYTES", 150)
    monkeypatch.setattr(csv_pieces, "PIECE_LINES", 50)
    # binaryFile.maxLength makes Spark fail any task that loads a larger file in full.
    size_limits = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.sources.binaryFile.maxLength": "150",
    }
    with changed_settings(spark, size_limits):
        yield


def catch_up(spark, catalog_df, base_dir):
    stream_df = series_files.read_export_folder(
        spark, str(base_dir / "exports"), streaming=True
    )
    job = feed.export_events(stream_df, catalog_df, str(base_dir / "out"))
    job.catch_up()
    return job


def test_splits_large_files_and_recovers_from_crash_without_duplicates(
    spark, odd, odd_dir, tmp_path, monkeypatch
):
    def write_and_ingest(files: list[dict]):
        for file in files:
            write_file(
                tmp_path / "exports" / str(file["site_id"]) / file["file_path"],
                file["csv_text"],
            )
        return catch_up(spark, odd("series_catalog"), tmp_path)

    def simulate_crash(*_) -> None:
        raise OSError("stopped between storing a batch and logging it")

    files = read_records(odd_dir, "series_files")
    write_and_ingest(files[:2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped between"
    ):
        patch.setattr(ProgressLog, "record", simulate_crash)
        write_and_ingest(files[2:])
    job = write_and_ingest([])
    expected = run_sql(odd_dir, ingest_sql.INGEST_SERIES_FILES)

    assert_same_rows(job.read(), expected)
    progress_log = to_records(job.progress.read())
    assert len(progress_log) == 2 and sum(
        entry["accepted"] for entry in progress_log
    ) == len(expected)
    quarantined = run_sql(odd_dir, ingest_sql.QUARANTINE_SERIES_LINES)
    assert sum(entry["failed"] + entry["skipped"] for entry in progress_log) == len(
        quarantined
    )


def test_treats_glob_characters_literally_and_ignores_files_not_in_catalog(
    spark, table, tmp_path
):
    file_name = "meter [1] {a,b} 5%+*.csv"
    series = {
        "series_id": 1,
        "site_id": 1,
        "entity_type": "Sensor",
        "value_column": "v",
        "file_path": file_name,
    }
    catalog_df = table("series_catalog", [series])
    csv_body = "".join(f"2025-01-01 00:00:00,{n}\n" for n in range(2, 40))
    for new_file in "stray.csv", file_name:
        write_file(tmp_path / "exports" / new_file, f"time,v\n{csv_body}")
        job = catch_up(spark, catalog_df, tmp_path)
    assert_same_rows(
        job.read().select("line_no", "reading"), [(n, float(n)) for n in range(2, 40)]
    )
    assert_same_rows(
        job.progress.read().select("batch_no", "accepted"), [(1, 0), (2, 38)]
    )
