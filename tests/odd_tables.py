"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattloom.vocabulary import DEVICE_COLUMNS, REQUEST_FEATURES, VALUE_COLUMNS

KETTLE = "urn:b1:EnergyDevice:Kitchen:Kettle"
LAB_KETTLE_ID = "urn:b1:EnergyDevice:Lab:Kettle"
THERMOMETER_ID = "urn:b1:Sensor:Kitchen_Temperature"
MOTION_SENSOR_ID = "urn:b1:Sensor:Büro_2_Motion"
MODEL_ID_PREFIX = "urn:ml:MLModel:"
START_TIME = datetime(2025, 3, 29)

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_ATTR_TYPE = pa.struct(
    {
        "property_name": _TEXT,
        "reading": _DOUBLE,
        "unit_code": _TEXT,
        "observed_at": _TIME,
    }
)
NODE_TYPE = pa.struct(
    {
        "input_pos": _INT,
        "threshold": _DOUBLE,
        "left_node": _INT,
        "right_node": _INT,
        "leaf_value": _DOUBLE,
        "samples": _INT,
    }
)


def _columns_of_type(
    data_type: pa.DataType, names: str | tuple[str, ...]
) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split() if isinstance(names, str) else names, data_type)


_SCHEMAS = {
    "series_catalog": _columns_of_type(_LONG, "series_id site_id")
    | _columns_of_type(
        _TEXT,
        "urn_prefix building_name floor_name room_name entity_type short_name category",
    )
    | _columns_of_type(_TEXT, "property_name unit_code value_column file_path"),
    "series_files": _columns_of_type(_LONG, "file_id site_id")
    | _columns_of_type(_TEXT, "file_path csv_text"),
    "twin_entities": {"site_id": _LONG}
    | _columns_of_type(
        _TEXT,
        "entity_id entity_type display_name notes ref_building ref_floor ref_room",
    )
    | {"attrs": pa.list_(_ATTR_TYPE)},
    "twin_subscriptions": _columns_of_type(_LONG, "subscription_id site_id")
    | {
        "entity_type": _TEXT,
        "watched": pa.list_(_TEXT),
    },
    "readings": _columns_of_type(_LONG, "update_id site_id")
    | _columns_of_type(_TEXT, "entity_id entity_type property_name")
    | {"reading": _DOUBLE, "unit_code": _TEXT, "observed_at": _TIME},
    "notifications": _columns_of_type(_LONG, "notification_id site_id")
    | {"received_at": _TIME, "json_text": _TEXT},
    "property_rows": _columns_of_type(_LONG, "line_id site_id")
    | _columns_of_type(
        _TEXT, "property_name entity_id value_text observed_text unit_code"
    ),
    "site_days": {"site_id": _LONG, "obs_date": pa.date32()}
    | _columns_of_type(_DOUBLE, VALUE_COLUMNS),
    "registries": _columns_of_type(_LONG, "registry_id site_id")
    | _columns_of_type(_TEXT, "registry_name json_text"),
    "model_files": _columns_of_type(_LONG, "model_file_id registry_id")
    | {"file_name": _TEXT, "input_count": _INT, "trees": pa.list_(pa.list_(NODE_TYPE))}
    | _columns_of_type(pa.list_(_DOUBLE), "centers spreads"),
    "prediction_requests": _columns_of_type(_LONG, "request_id site_id registry_id")
    | {"requested_at": _TIME}
    | _columns_of_type(pa.list_(_TEXT), "wanted offline_models")
    | _columns_of_type(_DOUBLE, REQUEST_FEATURES),
    "fallback_defaults": {"feature_name": _TEXT}
    | _columns_of_type(_DOUBLE, "domain_default sensor_default"),
}


def arrow_table(name: str, rows: list[tuple] | list[dict]) -> pa.Table:
    columns = _SCHEMAS[name]
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        pa.schema(columns),
    )


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_all_tables(output_dir: Path, empty: bool = False) -> None:
    registries, model_files = _registries_and_files()
    tables = {
        "series_catalog": _catalog(),
        "series_files": _files(),
        "twin_entities": _entities(),
        "twin_subscriptions": _subscriptions(),
        "readings": _readings(),
        "notifications": _notifications(),
        "property_rows": _property_rows(),
        "site_days": _site_days(),
        "registries": registries,
        "model_files": model_files,
        "prediction_requests": _requests(),
        "fallback_defaults": [
            ("kettle_power", 0.0, 100.0),
            ("lab_occupancy", None, 0.3),
            ("predicted_occupancy", 0.3, None),
            ("occ_lag1", None, None),
            ("hour", 12.0, None),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(name, [] if empty else rows), output_dir / f"{name}.parquet"
        )


def _catalog() -> list[tuple]:
    series = [
        (
            1,
            "Ground",
            "Kitchen",
            "EnergyDevice",
            "Kettle",
            "activePower",
            "WTT",
            "W.mean_value",
            "power (W)/100% a+b.csv",
        ),
        (
            1,
            "Ground",
            "Kitchen",
            "EnergyDevice",
            "Kettle",
            "apparentPower",
            "",
            "VA.mean_value",
            "ranked.csv",
        ),
        (
            1,
            "Ground",
            "Kitchen",
            "EnergyDevice",
            "Kettle",
            "dailyEnergyConsumed",
            "KWH",
            "kWh.mean_value",
            "long.csv",
        ),
        (
            1,
            "Upper",
            "Lab",
            "EnergyDevice",
            "Kettle",
            "activePower",
            None,
            "kWh.mean_value",
            "long.csv",
        ),
        (
            1,
            "Upper",
            "Lab",
            "EnergyDevice",
            "Kettle",
            "apparentPower",
            "VA",
            "VA.mean_value",
            "nowhere.csv",
        ),
        (
            1,
            "Upper",
            "Kitchen",
            "Sensor",
            "Temperature",
            "temperature",
            "CEL",
            "°C.mean_value",
            "warmth.csv",
        ),
        (
            1,
            "Upper",
            "Büro_2",
            "Sensor",
            "Motion",
            "occupancy",
            None,
            "state.mean_value",
            "warmth.csv",
        ),
        (
            1,
            "Upper",
            "Lab",
            "Sensor",
            "Door",
            "doorState",
            None,
            "state.mean_value",
            "untimed.csv",
        ),
        (
            1,
            "Upper",
            "Lab",
            "Sensor",
            "Humidity",
            "relativeHumidity",
            "P1",
            "%.mean_value",
            "header only.csv",
        ),
        (
            2,
            "Ground",
            "Lab",
            "Sensor",
            "Temperature",
            "temperature",
            "CEL",
            "°C.mean_value",
            "warmth.csv",
        ),
        (
            2,
            "Ground",
            "Lab",
            "Sensor",
            "Humidity",
            "relativeHumidity",
            "P1",
            "%.mean_value",
            "empty.csv",
        ),
    ]
    return [
        (
            series_id,
            site_id,
            f"urn:b{site_id}",
            "Hall",
            floor,
            room,
            entity_type,
            name,
            None,
            *rest,
        )
        for series_id, (site_id, floor, room, entity_type, name, *rest) in enumerate(
            series, start=1
        )
    ]


def _files() -> list[tuple]:
    power_lines = [
        '"time","W.mean_value"',
        '"2025-03-29T08:00:00.000+04:00",""',
        '" 2025-03-31T08:00:00Z ","7"',
        '"2025-03-30T02:30:00.000+04:00"," 1.5e2 "',
        "",
        '"time","W.mean_value"',
        "2025-03-29 23:59:59.999999-11:00,-1,surplus",
        '2025-03-30T02:30:00,"7,5"',
        "2025-03-30T02:30:00,151.",
        "2025-02-30T00:00:00,1",
        "2025-03-30T24:00:00,1",
        "2025-03-30T10:00:00.1234567,1",
        *(
            f"2025-03-30T11:00:00,{text}"
            for text in ("NaN", "inf", "3.1f", "1e999", "٣", "  ")
        ),
        "2025-03-30T12:00:00",
        "2025-03-30T20:00:00,60",
        "2025-04-01T09:00:00,70",
        "2025-04-04T12:00:00,+.5",
    ]
    column_priority_lines = [
        'Time,"a,b.mean_value",Kettle,value,_time,VA.mean_value',
        "never,1,2,3,2025-03-29T01:00:00,4",
        "never,1,2,bad,2025-03-30T02:30:00,4",
        "never,1,,,2025-03-30T03:00:00,4",
        "never,,,,2025-04-02T00:00:00,4",
    ]
    energy_lines = [
        "kWh.mean_value,time",
        *(
            f"{n % 97},{START_TIME + timedelta(minutes=n * 7 % 4000)}"
            for n in range(2001)
        ),
    ]
    temperature_csv = '"°C.mean_value","time",value\n21.5,2025-03-30T06:00:00Z,9\n,2025-03-31T06:00:00Z,9\n'
    files = [
        (1, "power (W)/100% a+b.csv", "\r\n".join(power_lines)),
        (1, "ranked.csv", "\n".join(column_priority_lines) + "\n"),
        (1, "long.csv", "\r\n".join(energy_lines) + "\r\n"),
        (1, "warmth.csv", temperature_csv),
        (1, "untimed.csv", "TIME,state.mean_value\n2025-03-30T06:00:00Z,1"),
        (1, "header only.csv", "time,%.mean_value"),
        (1, "stray.csv", "timestamp,Value,_value\n2025-03-30T06:00:00Z,1,2\n"),
        (2, "warmth.csv", temperature_csv),
        (2, "empty.csv", ""),
    ]
    return [(file_id, *row) for file_id, row in enumerate(files, start=1)]


def _entities() -> list[dict]:
    def make_entity(
        entity_id: str, *attrs: tuple, site: int = 1, **fields: str
    ) -> dict:
        return {
            "site_id": site,
            "entity_id": entity_id,
            "entity_type": entity_id.split(":")[2],
            "attrs": attrs,
            **fields,
        }

    return [
        make_entity("urn:b1:Building:Hall"),
        make_entity("urn:b1:Floor:Ground", ref_building="urn:b1:Building:Hall"),
        make_entity("urn:b1:Floor:Upper", ref_building="urn:b1:Floor:Upper"),
        make_entity(
            "urn:b1:Room:Kitchen",
            ref_floor="urn:b1:Floor:Ground",
            display_name='The "big" kitchen',
        ),
        make_entity("urn:b1:Room:Lab"),
        make_entity(
            KETTLE,
            ("activePower", 5.0, "W", datetime(2025, 3, 1)),
            ("apparentPower", None, "VA", datetime(2026, 1, 1)),
            ref_room="urn:b1:Room:Kitchen",
        ),
        make_entity(
            LAB_KETTLE_ID,
            ("activePower", 1.0, "WTT", None),
            ("apparentPower", 2.0, None, None),
            ref_room="urn:b1:Room:Lab",
        ),
        make_entity(
            THERMOMETER_ID,
            ("temperature", 20.0, "CEL", START_TIME),
            ("occupancy", 1.0, None, START_TIME),
            ref_room="urn:b1:room:kitchen",
        ),
        make_entity(
            MOTION_SENSOR_ID,
            ("occupancy", 0.0, None, START_TIME),
            ref_room="urn:b1:Room:Büro_2",
        ),
        make_entity(
            "urn:b1:EnergyDevice:Cellar:Retired", ref_room="urn:b1:Floor:Ground"
        ),
        make_entity(
            "urn:b2:Sensor:Lab_Temperature", site=2, ref_room="urn:b1:Room:Kitchen"
        ),
    ]


def _subscriptions() -> list[tuple]:
    return [
        (1, 1, "EnergyDevice", ["apparentPower", "apparentPower", "ActivePower", None]),
        (2, 1, "Sensor", None),
        (3, 1, "Sensor", ["temperature"]),
        (4, 2, "Sensor", []),
        (5, 9, "EnergyDevice", None),
    ]


_EDGE_CASE_SERIES = [
    *[(1, KETTLE, "EnergyDevice", "activePower")] * 7,
    *[(1, KETTLE, "EnergyDevice", "apparentPower")] * 2,
    (1, KETTLE, "EnergyDevice", "ActivePower"),
    (1, KETTLE + " ", "EnergyDevice", "activePower"),
    (1, KETTLE + ":2", "EnergyDevice", "activePower"),
    (1, LAB_KETTLE_ID, "EnergyDevice", "activePower"),
    (1, "urn:b1:EnergyDevice:Lab:total", "EnergyDevice", "activePower"),
    (1, THERMOMETER_ID, "Sensor", "temperature"),
    (1, THERMOMETER_ID, "Sensor", "type"),
    (1, "urn:b1:Sensor:Kitchen", "Sensor", "temperature"),
    (1, "urn:b1:Sensor:kitchen_T", "Sensor", "temperature"),
    (1, MOTION_SENSOR_ID, "Sensor", "occupancy"),
    (1, "::Sensor:_", "Sensor", "relativeHumidity"),
    (2, "garbled", "Sensor", "temperature"),
    (2, THERMOMETER_ID, "Sensor", "doorState"),
]


def _readings() -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for i in range(400):
        observed_at = START_TIME + timedelta(
            minutes=30 * (i // 2), days=-rng.choice([0] * 9 + [3])
        )
        reading = rng.choice(
            [
                None,
                -1.0,
                0.0,
                9000.0,
                *(round(rng.uniform(1, 300), 2) for _ in range(8)),
            ]
        )
        rows.append(
            (
                2**53 + i,
                *rng.choice(_EDGE_CASE_SERIES),
                reading,
                rng.choice(["WTT", "KWT", "", None]),
                observed_at,
            )
        )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _notifications() -> list[tuple]:
    def make_property(
        value, observed_at="2025-03-30T02:30:00.000Z", **extra_fields
    ) -> dict:
        return {
            "value": value,
            "observedAt": observed_at,
            "type": "Property",
            **extra_fields,
        }

    def make_payload(*entities: dict, **json_options) -> str:
        return json.dumps(
            {"subscriptionId": "s", "data": list(entities)}, **json_options
        )

    kettle = {
        "id": KETTLE,
        "type": "EnergyDevice",
        "name": {"type": "Property", "value": "Kettle"},
        "activePower": make_property(1.25e-7, unitCode="WTT"),
        "ActivePower": make_property(12),
        "refRoom": make_property(1),
        "owner": {"type": "Relationship", "object": "x"},
        "firmware": "1.2",
        "tags": [1, 2],
    }
    edge_case_properties = {
        "a/b=ü %": make_property(True),
        "": make_property([1]),
        "007": make_property(None),
        "x" * 300: make_property({"value": 3}),
        "o": make_property('"7"'),
    }
    payloads = [
        make_payload(kettle),
        make_payload(kettle, indent=2, sort_keys=True),
        make_payload(
            kettle | {"activePower": make_property(3, "2025-03-30 02:30:00+04:00")},
            kettle | {"activePower": make_property(4.5)},
        ),
        make_payload(
            {
                "type": "Sensor",
                "temperature": make_property("21.5"),
                "occupancy": make_property(1, ""),
                "doorState": make_property(0, "soon"),
            }
        ),
        make_payload(
            {"id": MOTION_SENSOR_ID, **edge_case_properties},
            {"id": "bare", "type": "Sensor"},
            {},
        ),
        make_payload(),
        "{}",
        ' {"data": null}\n',
        None,
        "",
        make_payload(kettle, kettle)[:-40],
        make_payload(kettle) + make_payload(kettle),
        make_payload(kettle) + "] trailing",
        f"[{make_payload(kettle)}]",
        "{'data': []}",
        "42",
    ]
    return [(i, 1 + i // 12, START_TIME, payload) for i, payload in enumerate(payloads)]


def _property_rows() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        site_id, entity_id, _, property_name = rng.choice(_EDGE_CASE_SERIES)
        time = (
            START_TIME + timedelta(hours=rng.randrange(0, 96, 13), minutes=30)
        ).isoformat()
        time = rng.choice(
            [
                time + "Z",
                time + ".000+14:00",
                time.replace("T", " "),
                time + " UTC",
                "observedAt",
                time,
            ]
        )
        value = rng.choice(
            ["2.5e1", " 25 ", "25.0", "-1", "7", "0.3", "", " ", None, "7,5"]
        )
        rows.append((site_id, property_name, entity_id, value, time, None))
    rows.append((3, "activePower", KETTLE, "NaN", "2025-03-29T00:00:00Z", "WTT"))
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _site_days() -> list[dict]:
    rng = random.Random(3)

    def make_site_day(site_id: int, day_offset: int, **overrides: float) -> dict:
        activity = rng.random()
        values = {
            name: round(rng.uniform(0, 50) + 200 * activity, 2)
            for name in DEVICE_COLUMNS
        }
        for suffix, base, scale in (
            ("temperature", 18, 8),
            ("humidity", 20, 70),
            ("occupancy", 0, 1.4),
        ):
            values |= {
                name: round(base + scale * (activity + rng.gauss(0, 0.05)), 3)
                for name in VALUE_COLUMNS
                if suffix in name
            }
        values["total_power"] = sum(values[name] for name in DEVICE_COLUMNS)
        values = {
            name: -1.0 if rng.random() < 0.04 else value
            for name, value in values.items()
        }
        return {
            "site_id": site_id,
            "obs_date": date(2024, 12, 20) + timedelta(day_offset),
            **values,
            **overrides,
        }

    rows = [make_site_day(1, day) for day in range(130) if day % 11]
    rows[40]["kettle_power"] = rows[41]["fridge_power"] = rows[41]["total_power"] = (
        30000.0
    )
    rows += [
        make_site_day(2, day, lab_occupancy=-1.0, fridge_power=0.1, avg_humidity=45.1)
        for day in range(30)
    ]
    # Two of these 19 values lie exactly three standard deviations from the mean.
    rows += [
        make_site_day(3, day, kettle_power={4: 130.3, 9: 70.3}.get(day, 100.3))
        for day in range(19)
    ]
    return [*rows, make_site_day(4, 0)]


def model_node(
    name: str, inputs: list, outputs: list[str], depends_on=None, scaled: bool = False
) -> dict:
    """Build an MLModel registry node. Each input is a feature name, a ``(model, attribute)`` pair or a dict used as is."""

    def to_input_spec(item) -> dict:
        if isinstance(item, tuple):
            return {
                "name": item[1],
                "source": MODEL_ID_PREFIX + item[0],
                "attribute": item[1],
                "fromModel": True,
            }
        return item if isinstance(item, dict) else {"name": item, "source": "urn:feed"}

    properties = {
        "name": f"{name} «model»",
        "inputs": [to_input_spec(item) for item in inputs],
        "outputs": [
            {"name": output, "unit": f"unit {pos}"}
            for pos, output in enumerate(outputs)
        ],
        "modelPath": f"models/v1/{name}.forest",
        **({"scalerPath": f"{name}.scaler"} if scaled else {}),
    }
    node = {"id": MODEL_ID_PREFIX + name, "type": "MLModel"} | {
        key: {"type": "Property", "value": v} for key, v in properties.items()
    }
    return (
        node
        if depends_on is None
        else node | {"dependsOn": {"type": "Relationship", "object": depends_on}}
    )


def random_tree(rng: random.Random, input_count: int, depth: int) -> list[dict]:
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> int:
        index = len(nodes)
        nodes.append(dict.fromkeys(field.name for field in NODE_TYPE))
        if remaining_depth == 0 or rng.random() < 0.15:
            nodes[index].update(
                leaf_value=rng.uniform(-0.2, 1.2), samples=rng.randint(1, 9)
            )
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[index].update(
                input_pos=rng.randrange(input_count),
                threshold=rng.choice([0.0, 1.0, rng.random(), rng.random()]),
            )
            nodes[index].update(
                left_node=left,
                right_node=right,
                samples=nodes[left]["samples"] + nodes[right]["samples"],
            )
        return index

    build_subtree(depth)
    return nodes


def _registries_and_files() -> tuple[list[tuple], list[tuple]]:
    def application_node(name: str, outputs: list[str]) -> dict:
        return {
            "id": name,
            "type": "MLApplication",
            "name": {"value": name},
            "requiredOutputs": {"value": outputs},
        }

    def temporal_input(name: str) -> dict:
        return {"name": name, "source": "temporal"}

    occupancy = ("Presence", "predicted_occupancy")
    energy = ("Load", "predicted_energy")
    metrics = {
        "metrics": {
            "type": "Property",
            "value": {"r2_score": 1, "mae": 0.25, "trainingSamples": 7},
        }
    }
    valid_graph = [
        model_node(
            "Setpoint",
            [energy, occupancy, temporal_input("day_sin")],
            ["hvac_setpoint"],
        )
        | metrics,
        model_node(
            "Presence",
            ["lab_occupancy", "occ_lag1", temporal_input("is_weekend")],
            ["predicted_occupancy"],
        )
        | metrics,
        model_node(
            "Load",
            ["kettle_power", occupancy],
            ["predicted_energy", "co2_twin"],
            MODEL_ID_PREFIX + "Presence",
            scaled=True,
        ),
        model_node(
            "Damp",
            ["kitchen_humidity", "Kettle_Power", temporal_input("hour")],
            ["predicted_humidity"],
        ),
        model_node("Aimless", ["month"], ["anomaly_index"]),
        application_node(
            "Climate",
            ["hvac_setpoint", "hvac_setpoint", "predicted_humidity", "nothing"],
        ),
        application_node("Billing", ["predicted_energy", "hvac_setpoint"]),
    ]
    unprefixed_input = {
        "name": "predicted_occupancy",
        "source": "local",
        "attribute": "avg_humidity",
        "fromModel": True,
    }
    invalid_graph = [
        {
            "id": MODEL_ID_PREFIX + "Load",
            "type": "Note",
            "name": "not wrapped",
            "inputs": 3,
        },
        model_node("Load", ["fridge_power"], ["superseded"]),
        model_node(
            "Presence",
            ["kitchen_occupancy"],
            ["predicted_occupancy", "shared", "shared"],
        ),
        model_node(
            "Load",
            [occupancy, ("Ghost", "x"), ("Presence", "undeclared")],
            ["predicted_energy", "shared"],
        ),
        model_node("Egg", [("Hen", "hen"), occupancy], ["egg"]),
        model_node(
            "Hen",
            ["day_of_week"],
            ["hen"],
            [MODEL_ID_PREFIX + "Egg", MODEL_ID_PREFIX + "Egg"],
        ),
        model_node("Self", [("Self", "self")], ["self"]),
        model_node("Omelette", [("Egg", "egg"), energy], ["predicted_comfort_index"]),
        model_node("Local", ["kitchen_humidity"], ["avg_humidity"]) | {"id": "local"},
        model_node(
            "Linked",
            [unprefixed_input, temporal_input("kettle_power")],
            ["predicted_predicted_co2"],
            ["local"],
        ),
        model_node("Unlinked", [unprefixed_input], ["predicted_temperature"], []),
        model_node("NoFile", [("Wide", "wide")], ["no_file"]),
        model_node("NoScaler", [("NoFile", "no_file")], ["no_scaler"], scaled=True),
        model_node("Corrupt", ["temp_lag1"], ["corrupt"]),
        model_node(
            "ShortScaler", ["temp_lag1", "occ_lag1"], ["short_scaler"], scaled=True
        ),
        model_node(
            "Setpoint",
            [("NoScaler", "no_scaler"), ("Corrupt", "corrupt")],
            ["hvac_setpoint"],
        ),
        model_node("Wide", list(REQUEST_FEATURES[5:16]), ["wide"]),
        application_node("Farm", ["old"]),
        application_node("Farm", ["predicted_comfort_index", "egg", "hvac_setpoint"]),
    ]
    # The first stage has no training data, so whether each later stage is trainable depends on its upstream stage.
    chain = [model_node("Stage0", ["lab_occupancy"], ["total_power", "stage_0"])] + [
        model_node(
            f"Stage{n}",
            [(f"Stage{n - 1}", f"stage_{n - 1}"), REQUEST_FEATURES[n + 8]],
            ["total_power", f"stage_{n}"],
        )
        for n in range(1, 12)
    ]
    graphs = [
        (1, None, valid_graph),
        (2, 1, valid_graph),
        (3, 1, invalid_graph),
        (4, 2, chain[::-1]),
        (5, 2, valid_graph),
        (6, 9, valid_graph),
        (7, 3, []),
    ]
    registries = [
        (
            id_,
            site_id,
            f"registry {id_}",
            json.dumps({"@graph": nodes}, indent=id_ % 2 or None),
        )
        for id_, site_id, nodes in graphs
    ]
    malformed_texts = [
        registries[1][3][:-2],
        registries[1][3] + "}",
        '{"@graph": {}}',
        "[]",
        "",
    ]
    registries += [
        (20 + i, 1, f"broken {i}", text) for i, text in enumerate(malformed_texts)
    ]

    rng = random.Random(4)
    files = {}
    for registry_id, _, nodes in graphs:
        for node in (node for node in nodes if node["type"] == "MLModel"):
            name, input_count = Path(node["modelPath"]["value"]).stem, len(
                node["inputs"]["value"]
            )
            trees = [random_tree(rng, input_count, 4) for _ in range(rng.randint(1, 4))]
            files[registry_id, f"{name}.forest"] = (input_count, trees, None, None)
            files[registry_id, f"{name}.scaler"] = (
                input_count,
                None,
                [0.125] * input_count,
                [0.75] * input_count,
            )
    del files[3, "NoFile.forest"], files[3, "NoScaler.scaler"]
    files[3, "Corrupt.forest"] = (1, [], None, None)
    files[3, "ShortScaler.scaler"] = (2, None, [0.0, 0.0], [1.0])
    files[5, "Damp.forest"] = (None, *files[5, "Damp.forest"][1:])
    return registries, [
        (file_id, *key, *content)
        for file_id, (key, content) in enumerate(files.items())
    ]


def _requests() -> list[tuple]:
    rng = random.Random(5)
    valid_graph_outputs = [
        "hvac_setpoint",
        "predicted_energy",
        "predicted_occupancy",
        "predicted_humidity",
        "co2_twin",
        "anomaly_index",
    ]
    invalid_graph_outputs = [
        "predicted_comfort_index",
        "predicted_predicted_co2",
        "predicted_temperature",
        "hvac_setpoint",
        "shared",
        "egg",
    ]
    scenarios = {
        (1, 1): (valid_graph_outputs, ["Presence", "Load"]),
        (2, 1): (valid_graph_outputs, ["Presence", "Load"]),
        (1, 3): (invalid_graph_outputs, ["Presence", "Load", "Ghost"]),
        (2, 4): ([f"stage_{n}" for n in range(12)], [f"Stage{n}" for n in range(12)]),
        (1, 20): (valid_graph_outputs, []),
        (1, 99): (valid_graph_outputs, []),
    }
    rows = []
    for request_id, site_and_registry in enumerate(
        rng.choices(list(scenarios), [6, 2, 3, 8, 0.3, 0.3], k=240)
    ):
        outputs, models = scenarios[site_and_registry]
        requested = rng.choices(
            [*outputs, "HVAC_SETPOINT", None], k=rng.randint(0, 3)
        ) + ["wide"] * (request_id % 8 == 0)
        offline = rng.choice(
            [
                None,
                [None],
                *[[MODEL_ID_PREFIX + name for name in models if rng.random() < 0.35]]
                * 4,
            ]
        )
        values = [
            rng.choice([None, None, -1.0, 0.0, *(rng.random() for _ in range(5))])
            for _ in REQUEST_FEATURES
        ]
        rows.append(
            (
                request_id,
                *site_and_registry,
                START_TIME + timedelta(hours=rng.randrange(100)),
                requested,
                offline,
                *values,
            )
        )
    return rows
