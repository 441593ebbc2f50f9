"""Read CSV files that are too large for one task by byte range, preserving line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from wattloom.runtime import checkpoint_to_parquet
from wattloom.sources.files import as_pattern, build_file_columns, input_file_path

RANGE_START = "range_start"
SKIPPED_LINES = "skipped_lines"
PIECE_LINES = 1_000


def read_csv_chunks(
    spark: SparkSession, folder: str, over_bytes: int, paths: list[str] | None = None
) -> DataFrame:
    """Read CSVs under ``folder`` larger than ``over_bytes`` as ``text`` chunks with ``file_id, site_id, file_path``.

    Each chunk is a standalone CSV: the header plus a run of consecutive lines. ``skipped_lines`` counts the lines
    between the two, and ``range_start`` is the byte offset of the chunk's input split. If full ``paths`` are given,
    only those files are read and the directory isn't listed.

    Spark splits files at line boundaries. Each task numbers the lines it reads, and a prefix sum over one row per
    split gives each split's starting line in the file. The same join propagates the header to later splits.
    """
    source = folder if paths is None else list(map(as_pattern, paths))
    lines = spark.read.text(
        source, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    numbered_lines = lines.filter(col("_metadata.file_size") > over_bytes).select(
        input_file_path().alias("path"),
        col("_metadata.file_block_start").alias(RANGE_START),
        monotonically_increasing_id().alias("position"),
        concat("value", lit("\n")).alias("line"),
    )
    split_keys = ["path", RANGE_START]
    sorted_lines = sort_array(collect_list(struct("position", "line")))["line"]
    chunks = numbered_lines.groupBy(
        *split_keys, expr(f"position div {PIECE_LINES} AS piece_no")
    ).agg(
        F.min("position").alias("position"),
        count("*").alias("lines"),
        sorted_lines[0].alias("first_line"),
        array_join(sorted_lines, "").alias("text"),
    )
    chunks = checkpoint_to_parquet(chunks, "pieces")

    file_window = Window.partitionBy("path").orderBy(RANGE_START)
    splits = (
        chunks.groupBy(split_keys)
        .agg(
            F.min(struct("position", "first_line")).alias("first"),
            F.sum("lines").alias("lines"),
        )
        .select(
            *split_keys,
            (
                F.sum("lines").over(file_window) - col("lines") - col("first.position")
            ).alias("shift"),
            first("first.first_line").over(file_window).alias("header"),
        )
    )
    line_offset = col("position") + col("shift")
    return chunks.join(splits, split_keys).select(
        *build_file_columns(spark, folder, col("path")),
        when(line_offset == 0, col("text"))
        .otherwise(concat("header", "text"))
        .alias("text"),
        RANGE_START,
        greatest(line_offset - 1, lit(0)).cast("int").alias(SKIPPED_LINES),
    )
