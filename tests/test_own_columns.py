"""Tests for site-specific device and room columns, from the daily table through cleaning, training and serving."""

from __future__ import annotations

import hashlib
import json
import math
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.comparing import assert_same_rows, changed_settings, to_records, run_sql
from wattloom.operators.own_columns import column_name, sparse_to_wide
from wattloom.plans import daily, serving
from wattloom.queries import cleaning, daily_sql
from wattloom.streaming.requests import serve_requests

SPIKE_DAY = 17


@pytest.fixture(scope="module")
def feed(table):
    """Return readings for two sites.

    Site 1 has a studio whose temperature tracks its heater's power, with one power spike.
    Site 2 has a kettle with too few days of data.
    """
    rows = []
    for day in range(40):
        watts = 100.0 + day * 37 % 50
        series = [
            (
                1,
                "EnergyDevice:Studio:Heater",
                "activePower",
                9000.0 if day == SPIKE_DAY else watts,
            ),
            (1, "Sensor:Studio_Air", "temperature", watts / 5),
            (1, "Sensor:Studio_Air", "relativeHumidity", 40.0 if day else None),
            (1, "Sensor:Hall_Air", "relativeHumidity", 50.0),
            (2, "EnergyDevice:Kitchen:Kettle", "activePower", 7.0 if day < 5 else None),
        ]
        observed_at = datetime(2025, 3, 1) + timedelta(days=day)
        for site_id, entity, property_name, value in series:
            rows.append(
                (
                    len(rows),
                    site_id,
                    f"urn:b:{entity}",
                    entity.partition(":")[0],
                    property_name,
                    value,
                    None,
                    observed_at,
                )
            )
    return table("readings", rows)


def studio_requests(power_by_request: dict[int, int | None]) -> str:
    """Build JSON Lines requests for the studio temperature from a mapping of request ID to heater power."""
    base_request = {
        "site_id": 1,
        "registry_id": 1,
        "requested_at": "2025-05-01T09:00:00",
        "wanted": ["studio_temperature"],
    }
    sensors = {"studio_humidity": 40.0, "büro_temperature": 20.5}
    return "\n".join(
        json.dumps(base_request | sensors | {"request_id": n, "heater_power": w})
        for n, w in power_by_request.items()
    )


def test_column_name_depends_only_on_subject(spark):
    expected_stems = {
        "Kettle": "kettle",
        "CoffeeMachine": "coffeemachine",
        "Server_Room": "server_room",
        "Büro": "büro",
    }
    subjects = [
        *expected_stems,
        "KETTLE",
        "Kettle ",
        "Coffeemachine",
        "Server Room",
        "Server_room",
        "Total",
        "total",
        "",
        "_",
    ]
    subject_col = col("subject")
    subjects_df = spark.range(1).select(explode(lit(subjects)).alias("subject"))
    column_names = dict(
        subjects_df.select(
            subject_col, column_name(lit("power"), subject_col)
        ).collect()
    )
    assert all(
        column_names[subject] == f"{stem}_power"
        for subject, stem in expected_stems.items()
    )
    assert len({*column_names.values(), "total_power"}) == len(subjects) + 1


def test_cleaning_matches_per_site_reference(spark, sample_dir):
    def to_column_stem(subject: str) -> str:
        slug = "_".join(re.findall(r"[^\W_]+", subject.lower()))
        is_canonical = subject and subject in (
            slug.title(),
            "CoffeeMachine",
            "WaterDispenser",
        )
        return (
            slug
            if is_canonical
            else f"{slug}__{hashlib.md5(subject.encode()).hexdigest()[:10]}"
        )

    days_by_site = defaultdict(lambda: defaultdict(lambda: {"total_power": 0.0}))
    for row in to_records(run_sql(sample_dir, daily_sql.DAILY_DEVICE_ROOM_VALUES)):
        day = days_by_site[row["site_id"]][row["obs_date"]]
        day[f"{to_column_stem(row['subject'])}_{row['measure']}"] = row["mean_value"]
        if row["measure"] == "power":
            day["total_power"] += row["mean_value"]
        else:
            day[f"avg_{row['measure']}"] = row["site_mean"]
    expected = []
    for site_id, days in days_by_site.items():
        columns = {
            name: [day.get(name, -1.0) for day in days.values()]
            for name in set().union(*days.values())
        }
        power_columns = {
            name: values for name, values in columns.items() if name.endswith("_power")
        }
        for n, obs_date in enumerate(days if len(power_columns) > 1 else []):
            non_constant = [
                values for values in power_columns.values() if len(set(values)) > 1
            ]
            if all(
                abs(values[n] - statistics.mean(values)) <= 3 * statistics.stdev(values)
                for values in non_constant
            ):
                total = sum(
                    values[n]
                    for name, values in power_columns.items()
                    if name != "total_power"
                )
                cells = {name: values[n] for name, values in columns.items()} | {
                    "total_power": total
                }
                expected += [(site_id, obs_date, *cell) for cell in cells.items()]
    assert_same_rows(cleaning.clean_discovered_daily(spark, sample_dir), expected)


def test_output_schemas_do_not_depend_on_column_name_cardinality(spark, tmp_path):
    def build_output_schemas(num_names: int) -> dict:
        property_df = spark.range(40_000).selectExpr(
            "id AS line_id",
            "id div 20 AS site_id",
            "'activePower' AS property_name",
            f"concat('urn:b:EnergyDevice:Hall:Lamp', id div 2 % {num_names}) AS entity_id",
            "string(id % 7) AS value_text",
            "concat('2025-03-0', 1 + id % 2, 'T00:00:00') AS observed_text",
            "'WTT' AS unit_code",
        )
        output_dir = tmp_path / str(num_names)
        result = daily.build_daily_table(
            property_df, str(output_dir), discover_columns=True
        )
        cleaned_df = daily.clean_daily_table(result["daily"], str(output_dir))[
            "cleaned"
        ]
        assert (
            result["column_names"].count() == num_names
            and result.report["cells"] == 4000 * 11
        )
        assert_same_rows(cleaned_df, result["daily"])
        return {
            path.name: spark.read.parquet(str(path)).dtypes
            for path in output_dir.glob("[!_]*")
        }

    with changed_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        small_schemas = build_output_schemas(20)
        large_schemas = build_output_schemas(20_000)
    assert (
        small_schemas == large_schemas
        and ("day_name", "string") in large_schemas["cleaned"]
    )
