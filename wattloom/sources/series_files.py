"""Read and parse single-series CSV exports. Each file has its own header, so columns are resolved per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from wattloom.functions.entity_ids import series_entity_id
from wattloom.functions.projection import let, with_columns_once
from wattloom.functions.text import parse_number, parse_time, split_cells
from wattloom.runtime import get_default_task_count, estimate_task_count, use_all_cores
from wattloom.sources.csv_pieces import RANGE_START, SKIPPED_LINES, read_csv_chunks
from wattloom.sources.files import (
    DEFAULT_SITE_ID,
    build_file_columns,
    read_binary_files,
    decode_text_files,
)
from wattloom.vocabulary import DEVICE

# Header names in order of preference. Names ending in MEAN_SUFFIX are fallback value columns.
TIME_HEADERS = ["_time", "time", "timestamp", "Time"]
VALUE_HEADERS = ["_value", "value", "Value"]
MEAN_SUFFIX = ".mean_value"

FILE_KEY = ["site_id", "file_path"]
EVENT_ORDER = ["observed_at", "series_id", "line_no"]
EVENT_COLUMNS = [
    "series_id",
    "line_no",
    "site_id",
    "entity_id",
    "entity_type",
    "property_name",
    "reading",
    "unit_code",
    "observed_at",
]

WHOLE_FILE_BYTES = 8 * 2**20

_SERIES_COLUMNS = [
    "series_id",
    "site_id",
    "entity_id",
    "entity_type",
    "property_name",
    "unit_code",
]
_UNREAD = "unread"
_LINES_PER_BLOCK = 1_000
_LARGE_FILE_BYTES = 50_000
_TEXT_BYTES_PER_TASK = 16 * 2**20


def read_export_folder(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Read CSV exports as the ``series_files`` table, from one subfolder per site id or a single building's folder.

    Files over 8 MB are read by byte range, as one row per chunk. Each chunk includes the header, and all functions in
    this module accept chunks in place of whole files. A streaming read returns only the paths of such files, which
    :func:`with_large_file_chunks` then loads.
    """
    files = read_binary_files(spark, folder, "*.csv", streaming=streaming)
    is_large = col("length") > WHOLE_FILE_BYTES
    small_df = _normalize_export_files(
        decode_text_files(files.filter(~is_large), folder)
    )
    large_df = files.filter(is_large)
    if streaming:
        file_ref = struct(lit(folder).alias("folder"), "path").alias(_UNREAD)
        deferred_df = _normalize_export_files(
            large_df.select(*build_file_columns(spark, folder, col("path")), file_ref)
        )
        return small_df.unionByName(deferred_df, allowMissingColumns=True)
    return small_df if large_df.isEmpty() else _union_with_chunks(small_df, folder)


def with_large_file_chunks(batch_df: DataFrame) -> DataFrame:
    """Replace the deferred large-file references in a micro-batch of exports with the chunks of those files."""
    if _UNREAD not in batch_df.columns:
        return batch_df
    file_refs = batch_df.filter(isnotnull(_UNREAD)).select(f"{_UNREAD}.*").collect()
    small_df = batch_df.filter(isnull(_UNREAD)).drop(_UNREAD)
    return (
        _union_with_chunks(
            small_df, file_refs[0].folder, [ref.path for ref in file_refs]
        )
        if file_refs
        else small_df
    )


def describe_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each file's time and value columns, its data line count, and whether the catalog references it."""
    headers = _with_header(files).select(
        "file_id",
        *FILE_KEY,
        _find_time_column().alias("time_column"),
        _find_value_columns().alias("value_columns"),
        size(F.filter("lines", lambda line, index: (index > 0) & (line != "")))
        .cast("long")
        .alias("data_lines"),
    )
    if _has_chunks(files):
        headers = headers.groupBy(headers.columns[:-1]).agg(
            F.sum("data_lines").alias("data_lines")
        )
    catalog_files = catalog.select(*FILE_KEY, lit(True).alias("catalogued")).distinct()
    return (
        headers.join(catalog_files, FILE_KEY, "left")
        .drop(*FILE_KEY)
        .fillna({"catalogued": False})
    )


def parse_lines(catalog: DataFrame, files: DataFrame, *keep: str) -> DataFrame:
    """Parse each series' data lines into typed rows. ``reason`` is the rejection reason, or null for a valid event.

    A device series uses the first numeric value among its file's value columns, including a column named after the
    device. Any other series reads only the column specified in the catalog. ``keep`` lists extra catalog columns
    to pass through, which avoids joining every line back to the series metadata.
    """
    device_columns = _find_value_columns(col("short_name"))
    value_columns = when(col("entity_type") == DEVICE, device_columns).otherwise(
        _find_catalog_column()
    )
    lines = _explode_data_lines(
        catalog, files, _find_time_column(), value_columns, *keep
    )
    parsed_df = with_columns_once(
        lines,
        observed_at=parse_time(col("time_cell")),
        reading=get(array_compact(transform("value_cells", parse_number)), 0),
    )
    reason = (
        when(col("time_cell").isNull(), "no_time_column")
        .when(col("observed_at").isNull(), "bad_time")
        .when(col("reading").isNotNull(), None)
        .when(size("value_cells") == 0, "no_value_column")
        .when(trim(concat_ws("", "value_cells")) == "", "empty_value")
        .otherwise("bad_value")
    )
    return parsed_df.select(*EVENT_COLUMNS, *keep, reason.alias("reason"), "line_text")


def events(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that have a valid timestamp and value."""
    return lines.filter(col("reason").isNull()).drop("reason", "line_text")


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason."""
    return lines.filter(col("reason").isNotNull()).select(
        "series_id", "line_no", "reason", "line_text"
    )


def build_load_report(
    catalog: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Report each series' load status, line and event counts, and event time range."""
    event_time = when(col("reason").isNull(), col("observed_at")).alias("event_time")
    counts = (
        lines.groupBy("series_id", event_time)
        .count()
        .groupBy("series_id")
        .agg(
            F.sum("count").alias("data_lines"),
            F.sum(when(col("event_time").isNotNull(), col("count"))).alias("events"),
            count("event_time").alias("distinct_times"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )
    status = (
        when(col("file_id").isNull(), "file_missing")
        .when(col("events").isNull(), "no_events")
        .otherwise("loaded")
    )
    return (
        catalog.join(files.select("file_id", *FILE_KEY).distinct(), FILE_KEY, "left")
        .join(counts, "series_id", "left")
        .select(
            "series_id",
            "site_id",
            "property_name",
            status.alias("status"),
            *counts.columns[1:],
        )
        .fillna(0, ["data_lines", "events", "distinct_times"])
    )


def initial_values(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return each series' first valid reading in file order, defaulting to 0.

    Only the ``time`` column and the value column specified in the catalog are used.
    """

    def parse_cells(cells: Column) -> Column:
        reading, time = (
            get(cells, col(position)) for position in ("value_pos", "time_pos")
        )
        return struct(
            parse_number(reading).alias("reading"),
            parse_time(trim(time)).alias("observed_at"),
        )

    def null_if_invalid(record: Column) -> Column:
        return when(
            record["reading"].isNotNull() & record["observed_at"].isNotNull(), record
        )

    # coalesce short-circuits, so lines after the first valid one are not parsed.
    first_valid = aggregate(
        F.slice("lines", 2, size("lines")),
        lit(None).cast("struct<reading double, observed_at timestamp_ntz>"),
        lambda acc, line: coalesce(
            acc, let(let(split_cells(line), parse_cells), null_if_invalid)
        ),
    )
    indexed_df = with_columns_once(
        _with_header(
            _join_series(
                _repartition_by_join_key(files, _estimate_parse_tasks(files)), catalog
            )
        ),
        value_pos=_header_index(col("value_column")),
        time_pos=_header_index(lit("time")),
    )
    first_readings = with_columns_once(indexed_df, first=first_valid).filter(
        col("first").isNotNull()
    )
    if _has_chunks(files):
        first_readings = first_readings.groupBy("series_id").agg(
            min_by("first", SKIPPED_LINES).alias("first")
        )
    return catalog.join(
        first_readings.select("series_id", "first.*"), "series_id", "left"
    ).select(
        "series_id",
        "site_id",
        series_entity_id().alias("entity_id"),
        "property_name",
        "unit_code",
        coalesce("reading", lit(0.0)).alias("reading"),
        "observed_at",
        col("observed_at").isNull().alias("missing_data"),
    )


def _normalize_export_files(files: DataFrame) -> DataFrame:
    return files.withColumnRenamed("text", "csv_text").fillna(
        {"site_id": DEFAULT_SITE_ID}
    )


def _union_with_chunks(
    small_df: DataFrame, folder: str, paths: list[str] | None = None
) -> DataFrame:
    chunks = _normalize_export_files(
        read_csv_chunks(small_df.sparkSession, folder, WHOLE_FILE_BYTES, paths)
    )
    return small_df.withColumns(
        {RANGE_START: lit(0), SKIPPED_LINES: lit(0)}
    ).unionByName(chunks)


def _has_chunks(files: DataFrame) -> bool:
    return RANGE_START in files.columns


def _estimate_parse_tasks(files: DataFrame) -> int:
    """Estimate the task count from the text size. Exports compress so well that their on-disk size is a poor guide."""
    (text_bytes,) = files.agg(F.sum(octet_length("csv_text"))).first()
    return estimate_task_count(
        files.sparkSession, text_bytes or 0, _TEXT_BYTES_PER_TASK
    )


def _repartition_by_join_key(files: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition files by the catalog join key, so that one shuffle both sets the parallelism and serves the join."""
    if num_tasks > files.sparkSession.sparkContext.defaultParallelism:
        return files.repartition(
            num_tasks, *FILE_KEY, *([RANGE_START] if _has_chunks(files) else [])
        )
    return files if _has_chunks(files) else use_all_cores(files, "file_id")


def _join_series(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join files to their series. Chunks add their byte range to the join key to avoid skew from very large files."""
    if not _has_chunks(files):
        return files.join(catalog, FILE_KEY).withColumn(SKIPPED_LINES, lit(0))
    ranges = files.select(*FILE_KEY, RANGE_START).distinct()
    return files.join(ranges.join(catalog, FILE_KEY), ranges.columns)


def _with_header(files: DataFrame) -> DataFrame:
    split_df = with_columns_once(
        files, lines=split(replace("csv_text", lit("\r\n"), lit("\n")), "\n")
    )
    return with_columns_once(
        split_df, header=transform(split_cells(col("lines")[0]), _unescape_quotes)
    )


def _unescape_quotes(name: Column) -> Column:
    return replace(name, lit('""'), lit('"'))


def _header_index(header_name: Column) -> Column:
    return array_position("header", header_name).cast("int") - 1


def _find_time_column() -> Column:
    return get(array_intersect(lit(TIME_HEADERS), "header"), 0)


def _find_value_columns(*extra_names: Column) -> Column:
    preferred = array_intersect(array(*map(lit, VALUE_HEADERS), *extra_names), "header")
    return concat(
        preferred, F.filter("header", lambda name: name.endswith(MEAN_SUFFIX))
    )


def _find_catalog_column() -> Column:
    return array_intersect(array("value_column"), "header")


def _explode_data_lines(
    catalog: DataFrame,
    files: DataFrame,
    time_column: Column,
    value_columns: Column,
    *keep: str,
) -> DataFrame:
    """Explode each series into its non-empty data lines and extract the given time and value columns.

    ``time_cell`` is null only if the header lacks the time column. Large files are repartitioned in blocks of lines,
    so that a single large export is parsed in parallel. Smaller files are parsed in the same stage as the catalog join.
    """

    def get_cell(index: Column) -> Column:
        return coalesce(get("cells", index), lit(""))

    first_line_numbers = sequence(
        lit(2), greatest(size("lines"), lit(2)), lit(_LINES_PER_BLOCK)
    )
    line_blocks = transform(
        first_line_numbers,
        lambda start: struct(
            start.alias("first_line_no"),
            F.slice("lines", start, _LINES_PER_BLOCK).alias("block"),
        ),
    )

    def explode_blocks(df: DataFrame, condition: Column) -> DataFrame:
        positions = {
            "time_pos": _header_index(time_column),
            "value_pos": transform(value_columns, _header_index),
        }
        return (
            _with_header(
                _join_series(
                    df, catalog.withColumn("entity_id", series_entity_id())
                ).filter(condition)
            )
            .withColumns(positions)
            .select(
                *_SERIES_COLUMNS, *keep, *positions, SKIPPED_LINES, inline(line_blocks)
            )
        )

    is_large = octet_length("csv_text") > _LARGE_FILE_BYTES
    line_no = col(SKIPPED_LINES) + col("first_line_no")
    num_tasks = _estimate_parse_tasks(files)
    large_file_blocks = explode_blocks(files, is_large).repartition(
        max(num_tasks, get_default_task_count(files.sparkSession)), "series_id", line_no
    )
    blocks = explode_blocks(
        _repartition_by_join_key(files, num_tasks), ~is_large
    ).union(large_file_blocks)
    lines = blocks.select("*", posexplode("block").alias("offset", "line_text")).filter(
        col("line_text") != ""
    )
    return with_columns_once(lines, cells=split_cells(col("line_text"))).select(
        *_SERIES_COLUMNS,
        *keep,
        (line_no + col("offset")).alias("line_no"),
        "line_text",
        when(col("time_pos") >= 0, get_cell(col("time_pos"))).alias("time_cell"),
        transform("value_pos", get_cell).alias("value_cells"),
    )
