"""Read and validate the listener's per-property tables, which arrive as untyped text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    shiftright,
    struct,
    trim,
    when,
)

from wattloom.functions.projection import with_columns_once
from wattloom.functions.text import safe_folder_name, parse_number, parse_time
from wattloom.sources.files import DEFAULT_SITE_ID, input_file_path, split_site_and_path

# Header rows embedded in the data are identified by this value in the timestamp column.
HEADER_TIME_TEXT = "observedAt"
PROPERTY_FOLDER = "property_folder"

_ROW_CLASSES = ("header_row", "bad_time", "empty_value", "bad_value", "valid_row")
_ROW_BITS = 28


def read_property_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<property>_data.csv`` files as ``property_rows``, from one directory per site id or a single building.

    The columns are entity id, value, timestamp and an optional unit. ``line_id`` combines the input split's offset
    with a row counter, so it increases within each file however Spark splits it. It is not a line number.
    """
    lines = spark.read.csv(
        folder,
        schema="entity_id string, value_text string, observed_text string, unit_code string",
        escape='"',
        recursiveFileLookup=True,
        pathGlobFilter="*_data.csv",
    )
    site_id, file_path = split_site_and_path(spark, folder, input_file_path())
    split_start_kib = shiftright(col("_metadata.file_block_start"), 10)
    return lines.select(
        (
            shiftleft(split_start_kib, _ROW_BITS)
            + monotonically_increasing_id() % 2**_ROW_BITS
        ).alias("line_id"),
        coalesce(site_id, lit(DEFAULT_SITE_ID)).alias("site_id"),
        regexp_extract(file_path, r"([^/]*)_data\.csv\z", 1).alias("property_name"),
        *lines.columns,
    )


def read_listener_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the streaming listener's ``properties`` directory and convert it to the ``property_rows`` schema."""
    schema = (
        "notification_id bigint, entity_pos int, site_id bigint, property_name string, entity_id string,"
        " reading double, value_string string, observed_text string, unit_code string"
    )
    return to_property_rows(spark.read.schema(schema).parquet(folder))


def to_property_rows(properties: DataFrame) -> DataFrame:
    """Convert notification properties to ``property_rows``. ``line_id`` pairs notification id and entity position."""
    return properties.select(
        struct("notification_id", "entity_pos").alias("line_id"),
        "site_id",
        "property_name",
        "entity_id",
        coalesce(col("reading").cast("string"), "value_string").alias("value_text"),
        "observed_text",
        "unit_code",
    )


def with_property_folder(rows: DataFrame) -> DataFrame:
    """Add the partition column used to write one directory per property."""
    return rows.withColumn(PROPERTY_FOLDER, safe_folder_name(col("property_name")))


def classify_rows(property_rows: DataFrame) -> DataFrame:
    """Parse ``observed_at`` and ``reading``, and set ``row_class`` to ``valid_row`` or the first failed check."""
    parsed = with_columns_once(
        property_rows,
        observed_at=parse_time(col("observed_text")),
        reading=parse_number(col("value_text")),
    )
    return parsed.withColumn(
        "row_class",
        when(col("observed_text") == HEADER_TIME_TEXT, "header_row")
        .when(col("observed_at").isNull(), "bad_time")
        .when(col("reading").isNotNull(), "valid_row")
        .when(trim("value_text") != "", "bad_value")
        .otherwise("empty_value"),
    )


def nullify_redundant_text(classified: DataFrame) -> DataFrame:
    """Null out the raw text columns of valid rows, where the parsed timestamp and value make them redundant."""
    is_invalid = col("row_class") != "valid_row"
    return classified.withColumns(
        {name: when(is_invalid, col(name)) for name in ("value_text", "observed_text")}
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp and value, without the raw text columns."""
    return classified.filter(col("row_class") == "valid_row").select(
        "line_id",
        "site_id",
        "property_name",
        "entity_id",
        "reading",
        "unit_code",
        "observed_at",
    )


def filter_malformed_rows(classified: DataFrame) -> DataFrame:
    """Return rows that a strict load would reject. Header rows and empty values are not errors."""
    malformed = classified.filter(col("row_class").isin("bad_time", "bad_value"))
    return malformed.drop("observed_at", "reading").withColumnRenamed(
        "row_class", "reason"
    )


def summarize_table_quality(classified: DataFrame) -> DataFrame:
    """Report row counts by class, duplicate counts and whether a strict load would pass, per site and property."""
    group_keys = ["site_id", "property_name"]
    row_counts = classified.groupBy(
        *group_keys, "row_class", "entity_id", "observed_at", "reading"
    ).count()
    class_counts = [
        F.sum(when(col("row_class") == name, col("count")).otherwise(0)).alias(
            f"{name}s"
        )
        for name in _ROW_CLASSES
    ]
    duplicate_count = F.sum(
        when(col("row_class") == "valid_row", col("count") - 1).otherwise(0)
    )
    return (
        row_counts.groupBy(group_keys)
        .agg(
            F.sum("count").alias("total_rows"),
            *class_counts,
            duplicate_count.alias("repeats"),
        )
        .withColumn("strict_ok", col("bad_times") + col("bad_values") == 0)
    )
