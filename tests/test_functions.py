"""Unit tests for column functions, using hand-picked values."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, concat_ws

from wattloom.functions import dates, display, entity_ids, numeric, text


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that maps each input (a value or argument tuple) to a column function's result."""

    def evaluate(column_fn, inputs) -> dict:
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = spark.createDataFrame(
            pa.table({f"c{index}": values for index, values in enumerate(zip(*rows))})
        )
        return dict(
            zip(
                inputs,
                df.select(column_fn(*map(col, df.columns))).toArrow()[0].to_pylist(),
            )
        )

    return evaluate


def test_parse_time_preserves_wall_clock_time(apply):
    expected = {
        "2025-03-30T02:30:00.5+04:00": datetime(2025, 3, 30, 2, 30, 0, 500000),
        "2024-02-29 23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2025-02-29T00:00:00",
                "2025-01-01T00:00:60",
                "2025-01-01",
                "2025-01-01T00:00:00\n",
                "",
                None,
            ]
        ),
    }
    assert apply(text.parse_time, expected) == expected


def test_parse_number_accepts_only_finite_decimals(apply):
    expected = {
        " -1. ": -1.0,
        "+.5E1": 5.0,
        **dict.fromkeys(["NaN", "inf", "1d", "0x10", "1e999", "\t1", ".", "", None]),
    }
    assert apply(text.parse_number, expected) == expected


def test_split_cells_handles_embedded_commas_and_quotes(apply):
    expected = {
        'a,"b,c",,"d"",e"': ["a", "b,c", "", 'd"",e'],
        "": [""],
        '"",': ["", ""],
        '"1"2,3"': ['"1"2', '3"'],
    }
    assert apply(text.split_cells, expected) == expected


def test_parse_entity_id(apply):
    expected = {
        "urn:b1:EnergyDevice:Lab:Printer": ["EnergyDevice", "Lab", "Printer"],
        "urn:b1:Sensor:Open_Space_Motion": ["Sensor", "Open", "Space_Motion"],
        "urn:b1:Sensor:Lab": ["Sensor", "Lab", ""],
        "urn:b1:Sensor:Lab_Motion:": ["Sensor", "Unknown", "Unknown"],
        "urn:b1": ["Unknown", "Unknown", "Unknown"],
    }
    assert (
        apply(
            lambda entity_id: array(*entity_ids.parse_entity_id(entity_id).values()),
            expected,
        )
        == expected
    )


def test_clip_preserves_null(apply):
    expected = {-3.0: 0.0, 0.25: 0.25, 7.0: 1.0, None: None}
    assert apply(lambda value: numeric.clip(value, 0, 1), expected) == expected


def test_weeks_start_on_monday(apply):
    expected = {
        date(2025, 3, 30): "6 Sunday 1 3 30",
        date(2025, 3, 31): "0 Monday 0 3 31",
    }
    assert (
        apply(
            lambda day: concat_ws(" ", *dates.calendar_columns(day).values()), expected
        )
        == expected
    )


def test_display_text_infers_unit_from_first_matching_keyword(apply):
    expected = {
        ("occupancy_energy", 0.413): "41.3%",
        ("predicted_energy", 12812.04): "12812.0 W",
        ("hvac_setpoint", 21.76): "21.8 °C",
        ("predicted_co2", 639.6): "640 PPM",
        ("anomaly_score", 0.499): "NORMAL (0.50)",
        ("anomaly_score", 0.5): "ANOMALY (0.50)",
        ("Energy", 0.83): "0.830",
        ("predicted_energy", None): None,
    }
    assert apply(display.display_text, expected) == expected


def test_contribution_text_formats_sentences(apply):
    expected = {
        (
            "WTT",
            "Kettle_Power",
            1800.2,
            239.7,
        ): "Kettle_Power = 1800 W increases the prediction by 240 W",
        (
            "CEL",
            "lab_occupancy",
            0.4,
            -0.126,
        ): "lab_occupancy = 40.0 % decreases the prediction by 0.126 °C",
        (
            "ppm",
            "avg_humidity",
            45.0,
            0.0,
        ): "avg_humidity = 45.0 % has no effect on the prediction",
        (
            None,
            "is_weekend",
            1.0,
            2.5,
        ): "is_weekend = 1.0 increases the prediction by 2.5",
    }
    assert apply(display.contribution_text, expected) == expected
