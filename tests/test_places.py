"""Tests for static properties of places. All names and addresses are fictional."""

from __future__ import annotations

import json

from tests.comparing import assert_same_rows, to_records
from wattloom.operators import places
from wattloom.plans import twin
from wattloom.sources.tables import OPTIONAL_SCHEMAS

SPECIAL_CHARS_TEXT = ' "Büro" \\ 😀\n\t\x00,}'


def place(
    entity_id: str, entity_type: str, name: str | None = None, notes: str | None = None
) -> dict:
    fields = {
        "entity_id": entity_id,
        "entity_type": entity_type,
        "display_name": name,
        "notes": notes,
    }
    return {"site_id": 1, "attrs": [], **fields}


def test_text_and_levels_round_trip_through_documents(table, tmp_path):
    floor_levels = {
        "F0": 0,
        "F-007": 7,
        "F123456789": 123456789,
        "F1234567890": None,
        "F1\n": None,
        "F٣": None,
    }
    entities = [
        place(entity_id, "Floor", notes="no description") for entity_id in floor_levels
    ]
    entities += [
        place("B", "Building", "", SPECIAL_CHARS_TEXT),
        place("R2", "Room", "12"),
        place("r", "room", notes="no place"),
    ]
    documents_df = twin.describe_places(
        table("twin_entities", entities), str(tmp_path)
    )["documents"]
    expected = [
        (1, floor, "level", "Floor", None, level)
        for floor, level in floor_levels.items()
        if level is not None
    ]
    expected += [
        (1, "B", "name", "Building", "", None),
        (1, "B", "description", "Building", SPECIAL_CHARS_TEXT, None),
    ]
    assert_same_rows(
        places.parse_static_properties(documents_df),
        [*expected, (1, "R2", "name", "Room", "12", None)],
    )


def test_extra_properties_take_precedence_and_persist_across_runs(
    spark, table, tmp_path
):
    entities_df = table(
        "twin_entities", [place("F1", "Floor", "First"), place("S", "Sensor")]
    )
    extra_rows = [
        ("F1", "address", "1 Main Street", None),
        ("F1", "level", None, 2.0),
        ("F1", "area", None, 12.5),
    ]
    extra_rows += [
        ("F1", "name", None, None),
        ("F1", "type", "x", None),
        ("S", "area", None, 1.0),
        ("new", "a", "b", None),
    ]
    extra_df = spark.createDataFrame(
        [(1, *row) for row in extra_rows], OPTIONAL_SCHEMAS["place_properties"]
    )
    first_run = twin.describe_places(entities_df, str(tmp_path / "first"), extra_df)
    second_run = twin.describe_places(first_run["entities"], str(tmp_path / "second"))
    assert_same_rows(
        second_run["entities"].drop("static_properties"),
        entities_df.drop("static_properties"),
    )

    floor_json, sensor_json = (
        row["json_text"]
        for row in to_records(second_run["documents"].orderBy("entity_id"))
    )
    values = {"address": "1 Main Street", "area": 12.5, "level": 2, "name": "First"}
    properties = {
        name: {"type": "Property", "value": value} for name, value in values.items()
    }
    assert (
        json.loads(floor_json) == {"id": "F1", "type": "Floor", **properties}
        and '"value":2}' in floor_json
    )
    assert json.loads(sensor_json) == {"id": "S", "type": "Sensor"}
