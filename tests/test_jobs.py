"""Tests for batch job outputs, reports and idempotency."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, when

from tests.comparing import assert_same_rows, to_records, run_sql, read_records
from tests.odd_tables import KETTLE, MODEL_ID_PREFIX
from wattloom.operators import twin_structure
from wattloom.operators.ordering import split_into_batches
from wattloom.plans import daily, ingest, serving, twin
from wattloom.queries import daily_sql, ingest_sql, twin_sql
from wattloom.queries import serving as serving_queries
from wattloom.queries import twin as twin_queries


def test_ingest_partitions_by_property_reports_and_replaces_previous_output(
    odd, odd_dir, tmp_path
):
    ingest.ingest_exports(
        odd("series_catalog").withColumn("property_name", lit("old")),
        odd("series_files"),
        str(tmp_path),
    )
    result = ingest.ingest_exports(
        odd("series_catalog"), odd("series_files"), str(tmp_path)
    )
    assert [
        path.name.split("=")[1] for path in tmp_path.glob("_replaced/events/*/*=*")
    ] == ["old"]
    partitions = {path.name.split("=")[1] for path in (tmp_path / "events").glob("*=*")}
    assert partitions == {
        "activePower",
        "apparentPower",
        "dailyEnergyConsumed",
        "temperature",
    }
    assert result.report == {
        "events": len(run_sql(odd_dir, ingest_sql.INGEST_SERIES_FILES)),
        "first_at": "2025-03-29 00:00:00",
        "last_at": "2025-04-04 12:00:00",
        "missing_files": 1,
    }


def test_replay_files_are_sorted_by_sequence_number(odd, tmp_path):
    result = ingest.sequence_readings(odd("readings"), str(tmp_path))
    seq_numbers = [
        n
        for file in sorted((tmp_path / "events").glob("part-*"))
        for n in pq.read_table(file)["seq_no"].to_pylist()
    ]
    assert seq_numbers == list(range(1, result.report["events"] + 1))


def test_malformed_registries_are_quarantined(odd, tmp_path):
    result = ingest.load_registries(odd("registries"), str(tmp_path))
    assert_same_rows(
        result["quarantine"].select("registry_id"),
        [(registry_id,) for registry_id in range(20, 25)],
    )
    assert (
        result["inputs"].count()
        == result["models"].agg(F.sum(size("input_names"))).first()[0]
    )
    assert (
        result["outputs"].count()
        == result["models"].agg(F.sum(size("output_names"))).first()[0]
    )


def test_bootstrapped_twin_has_valid_links_and_accepts_all_exports(odd, tmp_path):
    catalog_df = odd("series_catalog")
    files_df = odd("series_files")
    result = twin.bootstrap_twin(
        catalog_df.withColumn("floor_name", lit("Ground")),
        files_df,
        str(tmp_path / "twin"),
    )
    assert result.report == {
        "series": 11,
        "series_with_missing_data": 6,
        "created_entities": 16,
        "links": 14,
        "broken_links": 0,
    }
    assert (
        twin.replay_exports(
            catalog_df, files_df, result["entities"], str(tmp_path / "replay")
        ).report["success_pct"]
        == 100
    )


def test_links_are_summarized_per_site(odd, tmp_path):
    result = twin.verify_links(
        odd("series_catalog").filter("series_id IN (1, 10)"),
        odd("twin_entities"),
        str(tmp_path),
    )
    assert_same_rows(result["sites"], [(1, 3, 0, True), (2, 3, 3, False)])


def test_merge_catalog_is_idempotent(odd, tmp_path):
    first = twin.merge_catalog(
        odd("series_catalog"), odd("twin_entities"), str(tmp_path / "first")
    )
    second = twin.merge_catalog(
        odd("series_catalog"), first["entities"], str(tmp_path / "second")
    )
    assert first.report["created"] > 0 and second.report["created"] == 0
    assert_same_rows(
        first["entities"].filter("outcome != 'created'").drop("outcome"),
        odd("twin_entities"),
    )


def test_replay_limit_selects_earliest_events(odd, odd_dir, tmp_path):
    result = twin.replay_exports(
        odd("series_catalog"),
        odd("series_files"),
        odd("twin_entities"),
        str(tmp_path),
        limit=7,
    )
    earliest_sql = f"SELECT series_id, line_no FROM ({ingest_sql.INGEST_SERIES_FILES}) ORDER BY observed_at, 1, 2 LIMIT 7"
    assert_same_rows(
        result["events"].select("series_id", "line_no"), run_sql(odd_dir, earliest_sql)
    )
    assert_same_rows(
        result["events"].groupBy("outcome").count(),
        [("accepted", 3), ("unknown_property", 4)],
    )
    assert result.report == {
        "sent": 7,
        "accepted": 3,
        "success_pct": pytest.approx(300 / 7),
    }


def test_subscriptions_cover_all_catalog_properties(spark, odd_dir):
    expected_sql = """
        SELECT site_id, entity_type, list_sort(list(DISTINCT property_name)) AS watched
        FROM series_catalog GROUP BY ALL"""
    assert_same_rows(
        twin_queries.create_subscriptions(spark, odd_dir).drop("subscription_id"),
        run_sql(odd_dir, expected_sql),
    )


def test_entities_are_exported_as_json(spark, odd_dir):
    documents = {
        row["entity_id"]: json.loads(row["json_text"])
        for row in to_records(twin_queries.export_twin_documents(spark, odd_dir))
    }
    assert len(documents) == len(read_records(odd_dir, "twin_entities"))
    assert documents["urn:b1:Room:Kitchen"]["name"] == {
        "type": "Property",
        "value": 'The "big" kitchen',
    }
    assert documents[KETTLE] == {
        "id": KETTLE,
        "type": "EnergyDevice",
        "refRoom": {"type": "Relationship", "object": "urn:b1:Room:Kitchen"},
        "activePower": {
            "type": "Property",
            "value": 5.0,
            "unitCode": "W",
            "observedAt": "2025-03-01T00:00:00Z",
        },
    }


def test_categories_propagate_to_entities_documents_and_searches(odd):
    catalog_df = odd("series_catalog").withColumn(
        "category", when(col("series_id") > 1, col("short_name"))
    )
    entities_df = twin_structure.build_entities(catalog_df)
    matched_df = twin_structure.find_entities(
        entities_df, category="Kettle", entity_id=KETTLE
    ).filter("site_id = 1")
    (row,) = to_records(twin_structure.entity_documents(matched_df))
    assert json.loads(row["json_text"])["deviceCategory"] == {
        "type": "Property",
        "value": "Kettle",
    }


@pytest.mark.parametrize("cut", ["site_id % 2 = 0", "update_id % 2 = 0", None])
def test_twin_state_is_independent_of_batching(odd, odd_dir, tmp_path, cut):
    readings_df = odd("readings")
    store = twin.TwinStore(odd("twin_entities"), str(tmp_path))
    reversed_batches = split_into_batches(readings_df, "update_id", 2)[::-1]
    for batch_id, batch_df in enumerate(
        (
            [readings_df.filter(cut), readings_df.filter(f"NOT ({cut})")]
            if cut
            else reversed_batches
        ),
        1,
    ):
        store.merge(batch_df, batch_id)
    assert_same_rows(store.read(), run_sql(odd_dir, twin_sql.UPSERT_TWIN_STATE))


def test_twin_ignores_duplicate_batches_and_redelivered_updates(odd, odd_dir, tmp_path):
    first_batch_df, _ = split_into_batches(odd("readings"), "update_id", 2)
    batches = [(first_batch_df, 1), (first_batch_df, 1), (odd("readings"), 2)]
    reports = [
        twin.merge_updates(
            odd("twin_entities"), batch_df, str(tmp_path), batch_id
        ).report
        for batch_df, batch_id in batches
    ]
    assert [report["applied"] for report in reports] == [True, False, True]

    # Simulate a crash between writing the state and committing the batch, which causes the batch to be reprocessed.
    max(tmp_path.glob("seen_ids/markers/*.json")).unlink()
    store = twin.TwinStore(odd("twin_entities"), str(tmp_path))
    assert store.merge(odd("readings"), 2)
    assert_same_rows(store.read(), run_sql(odd_dir, twin_sql.UPSERT_TWIN_STATE))
    rates = to_records(run_sql(odd_dir, twin_sql.UPDATE_SUCCESS_RATES))
    rejection_counts = [
        (reason, sum(row[reason] for row in rates))
        for reason in ("unknown_entity", "unknown_property")
    ]
    assert_same_rows(store.rejected.read().groupBy("reason").count(), rejection_counts)


def test_incremental_refresh_writes_only_affected_days(spark, odd, odd_dir, tmp_path):
    is_late = expr(
        "site_id = 1 AND to_date(observed_at) = DATE'2025-03-30' AND hour(observed_at) > 9"
    )
    for batch_id, batch_df in enumerate(
        [odd("readings").filter(~is_late), *[odd("readings").filter(is_late)] * 2]
    ):
        daily.refresh_daily_table(batch_df, str(tmp_path), batch_id)
    assert len(pq.read_table(tmp_path / "daily" / "changes" / "batch_id=1")) == 1
    assert_same_rows(
        daily.DailyStore(spark, str(tmp_path)).days.read(),
        run_sql(odd_dir, daily_sql.REFRESH_DAILY_DATASET),
    )


def test_daily_build_reports_excluded_data(odd, odd_dir, tmp_path):
    result = daily.build_daily_table(
        odd("property_rows"), str(tmp_path), daily_means=True
    )
    assert_same_rows(result["daily"], run_sql(odd_dir, daily_sql.DAILY_MEAN_DATASET))
    assert_same_rows(result["sites_without_power"], [(2,), (3,)])
    assert {row["reason"] for row in to_records(result["quarantine"])} == {
        "bad_time",
        "bad_value",
    }
    daily_rows = to_records(result["daily"].drop("total_power"))
    assert result.report["filled_cells"] == sum(
        value == -1 for row in daily_rows for value in row.values()
    )


def test_discovered_columns_cover_all_devices_and_rooms(odd, odd_dir, tmp_path):
    result = daily.build_daily_table(
        odd("property_rows"), str(tmp_path), discover_columns=True
    )
    values_by_date = {
        row["obs_date"]: dict(row["own_columns"]) for row in to_records(result["daily"])
    }
    column_names = {
        (row["measure"], row["subject"]): row["column_name"]
        for row in to_records(result["column_names"])
    }
    assert (
        column_names["power", "Kettle"]
        == "kettle_power"
        != column_names["power", "Kettle "]
    )
    for row in to_records(
        run_sql(
            odd_dir, f"FROM ({daily_sql.DAILY_DEVICE_ROOM_VALUES}) WHERE site_id = 1"
        )
    ):
        assert values_by_date[row["obs_date"]][
            column_names[row["measure"], row["subject"]]
        ] == pytest.approx(row["mean_value"])


def test_cleaning_reports_removed_rows_and_keeps_boundary_values(odd, tmp_path):
    result = daily.clean_daily_table(odd("site_days"), str(tmp_path))
    input_count = odd("site_days").count()
    cleaned_count = result["cleaned"].count()
    assert (result.report["rows_removed"], result.report["lost_pct"]) == (
        input_count - cleaned_count,
        pytest.approx(100 - 100 * cleaned_count / input_count),
    )
    boundary_df = result["outlier_summary"].filter(
        "site_id = 3 AND column_name = 'kettle_power'"
    )
    assert_same_rows(
        boundary_df.select("lower_bound", "upper_bound", "outliers"), [(70.3, 130.3, 0)]
    )


def test_serving_skips_and_reports_unloadable_models(odd, tmp_path, caplog):
    input_dfs = map(
        odd, ("prediction_requests", "registries", "model_files", "fallback_defaults")
    )
    result = serving.answer_requests(*input_dfs, str(tmp_path))
    unloadable = {
        row["model_id"].removeprefix(MODEL_ID_PREFIX)
        for row in to_records(result["unloadable_models"])
    }
    assert unloadable == {"NoFile", "NoScaler", "Corrupt", "ShortScaler", "Damp"}
    assert "5 models can't be loaded" in caplog.text
    assert (
        result.report["fallbacks"]
        == result["predictions"].agg(F.sum("fallbacks")).first()[0]
    )
    missing_outputs = {
        (row["registry_id"], row["output_name"])
        for row in to_records(result["unproduced_outputs"])
    }
    assert (1, "HVAC_SETPOINT") in missing_outputs and (
        1,
        "hvac_setpoint",
    ) not in missing_outputs
    assert 99 in dict(missing_outputs)


def test_each_explanation_has_matching_sentence(spark, odd_dir):
    explanations_df = serving_queries.explain_predictions(spark, odd_dir)
    for row in to_records(
        explanations_df.join(
            serving_queries.explanation_sentences(spark, odd_dir),
            explanations_df.columns[:3],
            "full",
        )
    ):
        effect = f" {row['direction']} " if row["contribution"] else " has no effect "
        assert (
            row["sentence"].startswith(f"{row['input_name']} = ")
            and effect in row["sentence"]
        )
        assert row["sentence"].endswith("unit 0") or not row["contribution"]
