"""Parse and build change notifications: JSON bodies that list entities with arbitrarily named properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    make_valid_utf8,
    map_filter,
    map_from_entries,
    posexplode_outer,
    regexp_replace,
    replace,
    rtrim,
    struct,
    substr,
    to_json,
    to_variant_object,
    transform,
    try_variant_get,
    when,
)

from wattloom.functions.projection import with_columns_once
from wattloom.functions.text import parse_json_object
from wattloom.kernels.documents import body_members

# Entity members that are never treated as properties, regardless of their value.
RESERVED_MEMBERS = ["id", "type", "@context", "refRoom", "refFloor", "refBuilding"]
UNKNOWN_ENTITY_PLACEHOLDER = "unknown"

_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
_MEMBERS_TYPE = "map<string, struct<type string, value variant, observedAt string, unitCode string>>"
_FALLBACK_PARSE_TYPE = "array<array<struct<name string, type string, number double, text string, observedAt string, unitCode string>>>"


def parse_bodies(notifications: DataFrame) -> DataFrame:
    """Parse each body, adding ``readable`` and ``entities``. A truncated body yields no entities, even complete ones.

    Spark's parser rejects some valid objects: those with very long strings and, in most sessions, duplicate keys.
    Only rejected bodies that end with a closing brace are sent to the Python fallback parser.
    """
    text = col("json_text")
    parsed = with_columns_once(notifications, body=parse_json_object(text))
    fallback_text = when(
        col("body").isNull() & rtrim(text, lit(" \t\r\n")).endswith("}"), text
    )
    fallback_udf = arrow_udf(body_members, _FALLBACK_PARSE_TYPE).asNondeterministic()
    entities = try_variant_get("body", "$.data", "array<variant>")
    return parsed.withColumn(
        "reread", fallback_udf(make_valid_utf8(fallback_text))
    ).select(
        *notifications.columns,
        (col("body").isNotNull() | col("reread").isNotNull()).alias("readable"),
        coalesce(entities, transform("reread", _to_entity_variant)).alias("entities"),
    )


def body_entities(bodies: DataFrame) -> DataFrame:
    """Return one row per entity with its ``properties`` map. A body without entities yields one placeholder row."""

    def get_string_member(name: str) -> Column:
        return coalesce(
            try_variant_get("entity", f"$.{name}", "string"),
            lit(UNKNOWN_ENTITY_PLACEHOLDER),
        )

    properties = map_filter(
        try_variant_get("entity", "$", _MEMBERS_TYPE),
        lambda name, member: ~name.isin(RESERVED_MEMBERS)
        & (member["type"] == "Property"),
    )
    notification_cols = ["notification_id", "site_id", "readable"]
    return bodies.select(
        *notification_cols, posexplode_outer("entities").alias("entity_pos", "entity")
    ).select(
        *notification_cols,
        "entity_pos",
        get_string_member("id").alias("entity_id"),
        get_string_member("type").alias("entity_type"),
        properties.alias("properties"),
    )


def explode_properties(bodies: DataFrame) -> DataFrame:
    """Return one row per entity property, with JSON numbers in ``reading`` and strings in ``value_string``."""
    members = body_entities(bodies).select(
        "*", explode_outer("properties").alias("property_name", "member")
    )
    value = col("member.value")
    # Only JSON strings can be cast to binary. Of the other types, only numbers start with a digit or minus sign.
    is_string = value.try_cast("binary").isNotNull()
    text = value.try_cast("string")
    return members.filter(col("member").isNotNull()).select(
        "notification_id",
        "entity_pos",
        "property_name",
        "site_id",
        "entity_id",
        "entity_type",
        when(~is_string & text.rlike(r"\A-?\d"), text.try_cast("double")).alias(
            "reading"
        ),
        when(is_string, text).alias("value_string"),
        col("member.observedAt").alias("observed_text"),
        col("member.unitCode").alias("unit_code"),
    )


def has_observation_time() -> Column:
    """Return whether a property has an observation time. Static properties, such as names, don't."""
    return col("observed_text") != ""


def build_property_inventory(properties: DataFrame) -> DataFrame:
    """Count occurrences, populated fields and distinct entities per site, entity type and property."""
    return properties.groupBy("site_id", "entity_type", "property_name").agg(
        count("*").alias("occurrences"),
        count_if(has_observation_time()).alias("timed"),
        count("reading").alias("numeric_values"),
        count("unit_code").alias("with_unit"),
        count_distinct("entity_id").alias("entities"),
    )


def build_entity_json(identity: Column, attrs: Column) -> Column:
    """Serialize an entity to JSON: the ``identity`` struct's fields, then each ``attrs`` entry that has a reading."""

    def to_member(attr: Column) -> Column:
        observed_at = concat(
            replace(attr["observed_at"].cast("string"), lit(" "), lit("T")), lit("Z")
        )
        property_struct = struct(
            lit("Property").alias("type"),
            attr["reading"].alias("value"),
            when(attr["unit_code"] != "", attr["unit_code"]).alias("unitCode"),
            observed_at.alias("observedAt"),
        )
        return struct(attr["property_name"], property_struct)

    valid = F.filter(
        attrs,
        lambda attr: attr["reading"].isNotNull()
        & ~attr["property_name"].isin(RESERVED_MEMBERS),
    )
    return append_json_members(
        to_json(identity, _IGNORE_NULLS_OPTIONS), transform(valid, to_member)
    )


def append_json_members(json_object: Column, entries: Column) -> Column:
    """Append an array of name-value pairs to a non-empty, serialized JSON object."""
    entries_json = to_json(map_from_entries(entries), _IGNORE_NULLS_OPTIONS)
    # Merge the two objects by replacing the braces between them with a comma.
    merged = concat(
        regexp_replace(json_object, r"\}\z", ","), substr(entries_json, lit(2))
    )
    return regexp_replace(merged, r",\}\z", "}")


def build_notification_json(subscription_id: Column, entity_json: Column) -> Column:
    """Build the notification body for one subscription and one JSON-encoded entity."""
    prefix = concat(
        lit('{"type":"Notification","subscriptionId":"'), subscription_id.cast("string")
    )
    return concat(prefix, lit('","data":['), entity_json, lit("]}"))


def _to_entity_variant(members: Column) -> Column:
    def to_map_entry(member: Column) -> Column:
        value = coalesce(
            member["number"].cast("variant"), member["text"].cast("variant")
        )
        metadata_cols = (
            member[name].alias(name) for name in ("type", "observedAt", "unitCode")
        )
        wrapped = to_variant_object(struct(value.alias("value"), *metadata_cols))
        return struct(
            member["name"], when(member["type"].isNull(), value).otherwise(wrapped)
        )

    return to_variant_object(map_from_entries(transform(members, to_map_entry)))
