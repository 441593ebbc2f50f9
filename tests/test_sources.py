"""Tests for reading directories of raw files."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length, udf

from tests.comparing import assert_same_rows, changed_settings, read_records
from tests.odd_tables import KETTLE, MODEL_ID_PREFIX, model_node, write_file
from wattloom.operators.daily import last_of_day
from wattloom.plans.ingest import validate_property_tables
from wattloom.sources import csv_pieces, registries, series_files
from wattloom.sources.property_tables import (
    classify_rows,
    filter_malformed_rows,
    read_property_folder,
    valid_rows,
)


def test_exports_in_site_folders_match_series_files_table(
    spark, odd, odd_dir, tmp_path
):
    export_dir = tmp_path / "all exports"
    for file in read_records(odd_dir, "series_files"):
        write_file(
            export_dir / str(file["site_id"]) / file["file_path"],
            "\N{BYTE ORDER MARK}" + file["csv_text"],
        )
    actual_df = series_files.parse_lines(
        odd("series_catalog"), series_files.read_export_folder(spark, str(export_dir))
    )
    assert_same_rows(
        actual_df, series_files.parse_lines(odd("series_catalog"), odd("series_files"))
    )


def test_byte_range_reads_match_whole_file_reads(
    spark, odd, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(series_files, "WHOLE_FILE_BYTES", 150)
    monkeypatch.setattr(csv_pieces, "PIECE_LINES", 3)
    for file in read_records(odd_dir, "series_files"):
        write_file(
            tmp_path / str(file["site_id"]) / file["file_path"],
            "\N{BYTE ORDER MARK}" + file["csv_text"],
        )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        chunks_df = series_files.read_export_folder(spark, str(tmp_path))
    num_ranges, max_length = chunks_df.agg(
        count_distinct(csv_pieces.RANGE_START), F.max(length("csv_text"))
    ).first()
    assert num_ranges > 5 and max_length < 200

    def build_outputs(files_df) -> list:
        catalog_df = odd("series_catalog")
        lines_df = series_files.parse_lines(catalog_df, files_df)
        headers_df = series_files.describe_files(files_df, catalog_df)
        report_df = series_files.build_load_report(catalog_df, files_df, lines_df)
        return [
            lines_df,
            headers_df.drop("file_id"),
            report_df,
            series_files.initial_values(catalog_df, files_df),
        ]

    for actual_df, expected_df in zip(
        build_outputs(chunks_df), build_outputs(odd("series_files"))
    ):
        assert_same_rows(actual_df, expected_df)


def test_registry_site_id_is_inferred_from_folder(spark, odd_dir, tmp_path):
    json_text = read_records(odd_dir, "registries")[0]["json_text"]
    write_file(tmp_path / "fleet.jsonld", json_text)
    write_file(tmp_path / "7" / "own.v2.json", json_text[:-5])
    write_file(tmp_path / "7" / "notes.txt", "")
    parsed_df = registries.parse_registries(
        registries.read_registry_folder(spark, str(tmp_path))
    )
    assert_same_rows(
        parsed_df.select("site_id", "registry_name", "readable"),
        [(None, "fleet", True), (7, "own.v2", False)],
    )


def test_registries_support_custom_id_prefix_and_capitalized_inputs(spark, table):
    node = model_node(
        "Load",
        ["Kettle_power", ("Presence", "predicted_occupancy")],
        ["predicted_energy"],
    )
    registries_df = table(
        "registries",
        [
            (
                1,
                None,
                "main",
                json.dumps({"@graph": [node]}).replace(MODEL_ID_PREFIX, "urn:other:"),
            )
        ],
    )
    settings = {
        registries.MODEL_ID_PREFIX_SETTING: "urn:other:",
        registries.LOWER_CASE_INPUTS_SETTING: "true",
    }
    with changed_settings(spark, settings):
        models_df = registries.explode_models(
            registries.parse_registries(registries_df)
        )
    expected = [(["kettle_power", "predicted_occupancy"], ["urn:other:Presence"])]
    assert_same_rows(models_df.select("inputs.input_name", "dependencies"), expected)


def test_last_line_takes_precedence_when_property_file_is_split(spark, tmp_path):
    header = "entity_id,activePower,observedAt,unit\r\n"
    lines = [
        f"{KETTLE},{value},2025-03-30T02:30:00.000Z,WTT\r\n"
        for value in range(400, 0, -1)
    ]
    write_file(
        tmp_path / "a b+c" / "3" / "activePower_data.csv",
        "".join([header, *lines[:9], header, *lines[9:]]),
    )
    valid_df = valid_rows(
        classify_rows(read_property_folder(spark, str(tmp_path / "a b+c")))
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert [row.reading for row in valid_df.orderBy("line_id").collect()] == list(
            range(400, 0, -1)
        )
        latest_df = last_of_day(valid_df, "line_id").select(
            "site_id", "property_name", "reading"
        )
        assert_same_rows(latest_df, [(3, "activePower", 1.0)])


def test_validation_scans_input_once_and_writes_valid_rows_to_separate_partition(
    spark, odd, tmp_path
):
    raw_df = odd("property_rows")
    rows_scanned = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_scanned.add(1) is None, "boolean"
    ).asNondeterministic()
    result = validate_property_tables(raw_df.filter(count_row_udf()), str(tmp_path))
    assert rows_scanned.value == raw_df.count()

    valid_df = valid_rows(classify_rows(raw_df))
    assert result.report["valid_rows"] == valid_df.count()
    assert_same_rows(
        spark.read.parquet(f"{result.path('rows')}/row_class=valid_row").select(
            valid_df.columns
        ),
        valid_df,
    )
    assert_same_rows(result["quarantine"], filter_malformed_rows(classify_rows(raw_df)))
