"""Building and taking apart entity ids such as ``urn:b1:EnergyDevice:Kitchen:Kettle``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, size, split, when

from wattloom.vocabulary import DEVICE, SENSOR

UNKNOWN = "Unknown"


def parse_entity_id(entity_id: Column) -> dict[str, Column]:
    """Parse an id into ``id_type``, ``id_room`` and ``id_name``, using ``Unknown`` for parts that can't be parsed.

    A device id ends in ``:<room>:<name>`` and a sensor id in ``:<room>_<name>``.
    """
    segments = split(entity_id, ":")
    id_type = get(segments, 2)
    room_segment = get(segments, 3)
    is_device = (id_type == DEVICE) & (size(segments) == 5)
    is_sensor = (id_type == SENSOR) & (size(segments) == 4)
    room_and_name = split(room_segment, "_", 2)
    sensor_name = coalesce(get(room_and_name, 1), lit(""))
    return {
        "id_type": coalesce(id_type, lit(UNKNOWN)),
        "id_room": when(is_device, room_segment)
        .when(is_sensor, room_and_name[0])
        .otherwise(UNKNOWN),
        "id_name": when(is_device, get(segments, 4))
        .when(is_sensor, sensor_name)
        .otherwise(UNKNOWN),
    }


def series_entity_id() -> Column:
    """Build the device or sensor id for a catalog row."""
    device_id = concat_ws(":", "urn_prefix", lit(DEVICE), "room_name", "short_name")
    sensor_id = concat_ws(
        ":", "urn_prefix", lit(SENSOR), concat_ws("_", "room_name", "short_name")
    )
    return when(col("entity_type") == DEVICE, device_id).otherwise(sensor_id)


def series_place_id(place_type: str) -> Column:
    """Build the ``Room``, ``Floor`` or ``Building`` id for a catalog row."""
    return concat_ws(":", "urn_prefix", lit(place_type), f"{place_type.lower()}_name")
