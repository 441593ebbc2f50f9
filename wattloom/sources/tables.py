"""Schemas and readers for the input tables. Explicit schemas avoid running a Spark job for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from wattloom.sources.files import matching_paths, get_size_bytes
from wattloom.vocabulary import (
    MEASURES,
    CUSTOM_COLUMNS,
    REQUEST_FEATURES,
    VALUE_COLUMNS,
)

TREES_TYPE = (
    "array<array<struct<input_pos int, threshold double, left_node int, right_node int,"
    " leaf_value double, samples int>>>"
)
_STATIC_FIELDS = "property_name string, value_string string, value_number double"
STATIC_PROPERTIES_TYPE = f"array<struct<{_STATIC_FIELDS}>>"


def _double_fields_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"`{name}` double" for name in names)


SCHEMAS = {
    "series_catalog": (
        "series_id bigint, site_id bigint, urn_prefix string, building_name string, floor_name string,"
        " room_name string, entity_type string, short_name string, category string, property_name string,"
        " unit_code string, value_column string, file_path string"
    ),
    "series_files": "file_id bigint, site_id bigint, file_path string, csv_text string",
    "twin_entities": (
        "site_id bigint, entity_id string, entity_type string, display_name string, notes string,"
        " ref_building string, ref_floor string, ref_room string,"
        " attrs array<struct<property_name string, reading double, unit_code string, observed_at timestamp_ntz>>,"
        f" category string, static_properties {STATIC_PROPERTIES_TYPE}"
    ),
    "twin_subscriptions": "subscription_id bigint, site_id bigint, entity_type string, watched array<string>",
    "readings": (
        "update_id bigint, site_id bigint, entity_id string, entity_type string, property_name string,"
        " reading double, unit_code string, observed_at timestamp_ntz"
    ),
    "notifications": "notification_id bigint, site_id bigint, received_at timestamp_ntz, json_text string",
    "property_rows": (
        "line_id bigint, site_id bigint, property_name string, entity_id string, value_text string,"
        " observed_text string, unit_code string"
    ),
    "site_days": f"site_id bigint, obs_date date, {_double_fields_ddl(VALUE_COLUMNS)}",
    "registries": "registry_id bigint, site_id bigint, registry_name string, json_text string",
    "model_files": (
        "model_file_id bigint, registry_id bigint, file_name string, input_count int,"
        f" trees {TREES_TYPE}, centers array<double>, spreads array<double>"
    ),
    "prediction_requests": (
        "request_id bigint, site_id bigint, registry_id bigint, requested_at timestamp_ntz,"
        f" wanted array<string>, offline_models array<string>, {_double_fields_ddl(REQUEST_FEATURES)}"
    ),
    "fallback_defaults": "feature_name string, domain_default double, sensor_default double",
}

# Optional job inputs.
OPTIONAL_SCHEMAS = {
    "place_properties": f"site_id bigint, entity_id string, {_STATIC_FIELDS}",
    "formula_registry": SCHEMAS["registries"],
}

# Data types of the non-measurement columns in a daily table.
_DAILY_TYPES = {
    "site_id": "bigint",
    "obs_date": "date",
    "day_name": "string",
    CUSTOM_COLUMNS: "string",
} | dict.fromkeys(("day_of_week", "is_weekend", "month", "day_of_month"), "int")


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def resolve_schema(
    spark: SparkSession, location: str, name: str, file_format: str = "parquet"
) -> str:
    """Return a table's schema. For prediction requests, add any extra device and room columns now in the files."""
    if name != "prediction_requests" or not any(
        get_size_bytes(spark, path) for path in matching_paths(spark, location)
    ):
        return SCHEMAS[name]
    columns = spark.read.load(location, file_format, mergeSchema=True).columns
    measure_columns = [
        column for column in columns if column.rpartition("_")[2] in MEASURES.values()
    ]
    custom_columns = tuple(
        column for column in measure_columns if column.lower() not in REQUEST_FEATURES
    )
    return (
        f"{SCHEMAS[name]}, {_double_fields_ddl(custom_columns)}"
        if custom_columns
        else SCHEMAS[name]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_csv_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a flat table from CSV with a header row. Fails on a header mismatch or malformed records."""
    schema = (SCHEMAS | OPTIONAL_SCHEMAS)[name]
    return spark.read.csv(
        location,
        schema=schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_daily_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a daily table from CSV, deriving its device, room and calendar columns from the header."""
    header = spark.read.csv(location, header=True, escape='"').columns
    schema = ", ".join(
        f"`{name}` {_DAILY_TYPES.get(name, 'double')}" for name in header
    )
    daily_df = spark.read.csv(
        location,
        schema=schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    custom_columns = from_json(
        CUSTOM_COLUMNS, "map<string, double>", {"mode": "FAILFAST"}
    )
    return (
        daily_df.withColumn(CUSTOM_COLUMNS, custom_columns)
        if CUSTOM_COLUMNS in header
        else daily_df
    )


def read_json_table(
    spark: SparkSession, location: str, name: str, *, streaming: bool = False
) -> DataFrame:
    """Read a table from JSON Lines. Missing columns are null, and malformed records fail the read."""
    reader = spark.readStream if streaming else spark.read
    return reader.json(
        location, schema=resolve_schema(spark, location, name, "json"), mode="FAILFAST"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
