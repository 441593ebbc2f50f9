"""Per-document token counts for flat token files that have no index and end each document with a separator id."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from wattloom.llm.prefix_scan import prefix_scan
from wattloom.runtime import checkpoint, get_default_task_count
from wattloom.sources.files import read_binary_files

BLOCK_TOKENS = 2**21
_BLOCKS_PER_BUCKET = 4096


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and byte ``length`` of matching files under ``folder`` without reading their contents."""
    return read_binary_files(spark, folder, pattern).select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path, document_no, first_token, n_tokens, terminated`` per document, given a ``path, length`` listing.

    Tasks read blocks by byte range and search them for ``separator``, so files and documents can be any length.
    A prefix scan then computes, for each block, the number of preceding documents and the last one's end offset.
    Executors must be able to open the paths with PyArrow: a shared mount, HDFS, S3, GCS or Azure.

    Document and token indices are zero-based per file, and token counts exclude separators. Consecutive separators
    produce an empty document. Tokens after the last separator form a document with ``terminated`` set to false;
    a trailing partial token is ignored. Empty files and rows containing nulls are skipped, paths are
    deduplicated, and other columns are ignored.
    """
    file_sizes = (
        files.filter(col("path").isNotNull())
        .groupBy("path")
        .agg(expr(f"max(length) div {np.dtype(dtype).itemsize}").alias("file_tokens"))
        .filter(col("file_tokens") > 0)
    )
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks = file_sizes.withColumn("block_start", explode(block_starts))
    boundaries = blocks.repartition(
        get_default_task_count(files.sparkSession), "path", "block_start"
    ).mapInArrow(
        partial(
            _find_document_ends,
            separator=separator,
            dtype=np.dtype(dtype),
            block_tokens=block_tokens,
        ),
        "path string, file_tokens long, block_start long, ends array<long>",
    )
    with_offsets = prefix_scan(
        checkpoint(boundaries.filter(size("ends") > 0)),
        ["path"],
        expr(f"block_start div {block_tokens * _BLOCKS_PER_BUCKET}"),
        ["block_start"],
        sums={"documents_before": size("ends")},
        maxima={"end_before": array_max("ends")},
    ).rows
    previous_ends = concat(
        array(coalesce("end_before", lit(-1))), F.slice("ends", 1, size("ends") - 1)
    )
    spans = posexplode(
        arrays_zip(previous_ends.alias("after"), col("ends").alias("end"))
    )
    return with_offsets.select(
        "path", "file_tokens", "documents_before", spans.alias("in_block", "span")
    ).select(
        "path",
        (col("documents_before") + col("in_block")).alias("document_no"),
        (col("span.after") + 1).alias("first_token"),
        (col("span.end") - col("span.after") - 1).alias("n_tokens"),
        (col("span.end") < col("file_tokens")).alias("terminated"),
    )


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path."""
    uri_prefix, file_path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)?(.*)", path, re.DOTALL
    ).groups()
    return FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", uri_prefix or "file:") + quote(file_path)
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["block_start"]
            end = min(block["block_start"] + block_tokens, block["file_tokens"])
            file_system, path = resolve_arrow_path(block["path"])
            with file_system.open_input_file(path) as file:
                content = file.read_at(
                    (end - start) * dtype.itemsize, start * dtype.itemsize
                )
            tokens = np.frombuffer(content, dtype, count=end - start)
            ends = start + np.flatnonzero(tokens == separator)
            if end == block["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, end)
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )
