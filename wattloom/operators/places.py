"""Static properties of buildings, floors and rooms: values with no timestamp or unit, such as an address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    flatten,
    lit,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from wattloom.functions.projection import let
from wattloom.operators.feed import ENTITY_KEY, SERIES_KEY
from wattloom.sources.notifications import (
    explode_properties,
    build_notification_json,
    parse_bodies,
)
from wattloom.sources.tables import STATIC_PROPERTIES_TYPE

PLACE_TYPES = ["Building", "Floor", "Room"]

_TRAILING_DIGITS_PATTERN = r"(?<![0-9])([0-9]{1,9})\z"


def with_static_properties(
    entities: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Add ``static_properties`` to buildings, floors and rooms, leaving other entities unchanged.

    The defaults are ``name`` for every place, ``description`` from the notes of a building or room, and ``level`` from
    the trailing digits of a floor's id. Stored properties take precedence over defaults, and ``overrides`` over both.
    Null values are skipped. If a property has several override rows, the maximum value is used.
    """
    entity_type = col("entity_type")
    level = regexp_extract("entity_id", _TRAILING_DIGITS_PATTERN, 1).try_cast("double")
    defaults = array(
        make_static_property(lit("name"), col("display_name")),
        make_static_property(
            lit("description"), when(entity_type != "Floor", col("notes"))
        ),
        make_static_property(lit("level"), None, when(entity_type == "Floor", level)),
    )
    stored = supplied = lit(None).cast(STATIC_PROPERTIES_TYPE)
    if "static_properties" in entities.columns:
        stored = col("static_properties")
    if overrides is not None:
        entry = F.max(
            make_static_property(
                *map(col, ("property_name", "value_string", "value_number"))
            )
        ).alias("entry")
        by_entity = overrides.groupBy(SERIES_KEY).agg(entry).groupBy(ENTITY_KEY)
        entity_overrides = by_entity.agg(
            sort_array(collect_list("entry")).alias("given")
        )
        entities = entities.join(entity_overrides, ENTITY_KEY, "left")
        supplied = col("given")
    merged = when(
        entity_type.isin(PLACE_TYPES),
        merge_static_properties(supplied, stored, defaults),
    ).otherwise(stored)
    return entities.withColumn("static_properties", merged).drop("given")


def make_static_property(
    name: Column, text: Column | None, number: Column | None = None
) -> Column:
    """Build a static property struct with a string or numeric value."""
    return struct(
        name.alias("property_name"),
        lit(text).cast("string").alias("value_string"),
        lit(number).cast("double").alias("value_number"),
    )


def merge_static_properties(*arrays: Column) -> Column:
    """Merge static property arrays, dropping entries with no name or value and keeping the first entry per name."""

    def is_complete(entry: Column) -> Column:
        has_value = (
            entry["value_string"].isNotNull() | entry["value_number"].isNotNull()
        )
        return entry["property_name"].isNotNull() & has_value

    def deduplicate_by_name(entries: Column) -> Column:
        names = entries["property_name"]
        return F.filter(
            entries,
            lambda entry, index: array_position(names, entry["property_name"])
            == index + 1,
        )

    return let(
        F.filter(flatten(array_compact(array(*arrays))), is_complete),
        deduplicate_by_name,
    )


def parse_static_properties(documents: DataFrame) -> DataFrame:
    """Parse exported documents as a subscriber would, returning one row per document and property with no timestamp."""
    message = {
        "notification_id": lit(0),
        "json_text": build_notification_json(lit(0), col("json_text")),
    }
    properties = explode_properties(
        parse_bodies(documents.select("site_id", "json_text").withColumns(message))
    )
    static_properties = properties.filter(col("observed_text").isNull())
    return static_properties.select(
        *SERIES_KEY, "entity_type", "value_string", col("reading").alias("value_number")
    )
