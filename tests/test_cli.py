"""End-to-end CLI tests, from raw input files to predictions."""

from __future__ import annotations

import json

import pytest

from tests.comparing import assert_same_rows, run_sql, read_records
from tests.odd_tables import model_node, write_file
from wattloom import cli
from wattloom.queries import cleaning_sql, daily_sql, ingest_sql


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    """Return a helper that runs a job, writes to a directory named after it, and returns the printed report."""

    def run_job(job: str, *options: object) -> dict | None:
        cli.main(
            [
                job,
                "--tables",
                odd_dir,
                "--output",
                str(tmp_path / job),
                *map(str, options),
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_job


@pytest.mark.parametrize("job", [None, *cli.BATCH_JOBS, *cli.STREAMING_JOBS])
def test_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"] if job else ["--help"])
    assert ("--output" if job else "build-daily") in capsys.readouterr().out


def test_input_option_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["clean-daily", "--output", "anywhere"])
    assert "give --tables or --site-days" in capsys.readouterr().err


def test_query_output_is_written_under_query_name(spark, run, odd_dir, tmp_path):
    run("query", "outlier_values")
    result_df = spark.read.parquet(str(tmp_path / "query" / "outlier_values"))
    assert_same_rows(result_df, run_sql(odd_dir, cleaning_sql.OUTLIER_VALUES))


def test_query_accepts_only_known_parameters(spark, run, tmp_path):
    run(
        "query",
        "room_entity_lookup",
        "--set",
        "room=",
        "--set",
        "entity_types=Room,Floor",
    )
    result_df = spark.read.parquet(str(tmp_path / "query" / "room_entity_lookup"))
    assert_same_rows(
        result_df.select("entity_type").distinct(), [("Room",), ("Floor",)]
    )
    with pytest.raises(SystemExit, match="2"):
        run("query", "room_entity_lookup", "--set", "colour=red")


def test_clean_daily_reads_csv_export(spark, run, odd_dir, tmp_path):
    run("export-daily-csv")
    report = run(
        "clean-daily", "--daily-csv", tmp_path / "export-daily-csv" / "daily_csv"
    )
    expected = run_sql(odd_dir, cleaning_sql.REMOVE_OUTLIER_DAYS)
    assert report["rows_kept"] == len(expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clean-daily" / "cleaned")), expected
    )


def test_stream_exports_ingests_csv_files_incrementally(spark, run, odd_dir, tmp_path):
    files = read_records(odd_dir, "series_files")
    for new_files in files[:2], files[2:]:
        for file in new_files:
            write_file(
                tmp_path / "exports" / str(file["site_id"]) / file["file_path"],
                file["csv_text"],
            )
        run("stream-exports", "--exports", tmp_path / "exports")
    events_df = spark.read.parquet(str(tmp_path / "stream-exports" / "events")).drop(
        "batch_id"
    )
    assert_same_rows(events_df, run_sql(odd_dir, ingest_sql.INGEST_SERIES_FILES))


def test_build_daily_reads_listener_output(spark, run, odd, odd_dir, tmp_path):
    odd("notifications").write.parquet(str(tmp_path / "inbox"))
    run("stream-listen", "--notifications", tmp_path / "inbox")
    run("build-daily", "--listener-tables", tmp_path / "stream-listen" / "properties")
    daily_df = spark.read.parquet(str(tmp_path / "build-daily" / "daily"))
    assert_same_rows(
        daily_df, run_sql(odd_dir, daily_sql.NOTIFICATIONS_TO_DAILY_DATASET)
    )


def test_backfill_uses_models_trained_from_site_registry_file(run, odd_dir, tmp_path):
    write_file(
        tmp_path / "registries" / "1" / "main.jsonld",
        read_records(odd_dir, "registries")[0]["json_text"],
    )
    registry_args = "--registry-files", tmp_path / "registries"
    assert run("train-sites", *registry_args) == {
        "trained_models": 4,
        "skipped_models": 1,
        "zeroed_inputs": 2,
    }
    report = run(
        "backfill",
        *registry_args,
        "--saved-models",
        tmp_path / "train-sites" / "models",
    )
    assert report["complete"] + report["degraded"] == 4 * report["unavailable"] > 0


def test_serves_formulas_from_registry_file(spark, run, tmp_path):
    node = model_node("Flat", ["kettle_power"], ["predicted_energy"]) | {
        "formula": {"value": "0 * kettle_power + 7"}
    }
    write_file(tmp_path / "flat.jsonld", json.dumps({"@graph": [node]}))
    run("answer-formulas", "--registry-file", tmp_path / "flat.jsonld")
    predictions_df = spark.read.parquet(
        str(tmp_path / "answer-formulas" / "predictions")
    )
    assert_same_rows(predictions_df.select("prediction").distinct(), [(7.0,)])


def test_optional_input_is_read_only_when_specified(run, tmp_path):
    csv_text = "site_id,entity_id,property_name,value_string,value_number\n1,urn:b1:Building:Hall,storeys,,2\n"
    write_file(tmp_path / "places.csv", csv_text)
    assert run("describe-places")["static_properties"] == 1
    assert (
        run("describe-places", "--places-csv", tmp_path / "places.csv")[
            "static_properties"
        ]
        == 2
    )
