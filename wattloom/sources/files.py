"""File utilities and raw file readers for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    shiftrightunsigned,
    substr,
    url_decode,
    xxhash64,
)

# Site id for telemetry files outside a site directory, such as those from a single building.
DEFAULT_SITE_ID = 1

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, encoded like the input file paths that Spark reports."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist yet."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already. Is another job writing there?")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}.")


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents unless they exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.isFile(path):
        raise NotADirectoryError(f"{folder} is a file, but a folder is needed there.")
    fs.mkdirs(path)


def find_unused_path(spark: SparkSession, location: str) -> str:
    """Return the first unused path among ``<location>``, ``<location>.2``, ``<location>.3`` and so on."""
    fs, path = _get_fs_and_path(spark, location)
    suffixes = chain([""], (f".{version}" for version in count(2)))
    return location + next(
        suffix for suffix in suffixes if not fs.exists(path.suffix(suffix))
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file. It must not exist yet."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def split_site_and_path(
    spark: SparkSession, folder: str, path: Column
) -> tuple[Column, Column]:
    """Split a full path under ``folder`` into a site id (its numeric top-level directory, or null) and the rest."""
    fs, root = _get_fs_and_path(spark, folder)
    rel_path = substr(path, lit(len(fs.makeQualified(root).toString().rstrip("/")) + 2))
    return regexp_extract(rel_path, r"\A(\d+)/", 1).try_cast("long"), regexp_replace(
        rel_path, r"\A\d+/", ""
    )


def input_file_path() -> Column:
    """Return the full path of each row's source file, decoded from the URI that Spark reports."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def build_file_columns(spark: SparkSession, folder: str, path: Column) -> list[Column]:
    """Build ``file_id, site_id, file_path``. The id is a hash of the other two, so it is stable if ``folder`` moves."""
    site_id, file_path = split_site_and_path(spark, folder, path)
    file_id = shiftrightunsigned(xxhash64(site_id, file_path), 1)
    return [
        file_id.alias("file_id"),
        site_id.alias("site_id"),
        file_path.alias("file_path"),
    ]


def read_binary_files(
    spark: SparkSession, folder: str, pattern: str, *, streaming: bool = False
) -> DataFrame:
    """Read ``path``, ``length`` and ``content`` for non-empty files under ``folder`` whose names match ``pattern``."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )


def read_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read all matching non-empty UTF-8 files under ``folder`` and apply :func:`decode_text_files`."""
    return decode_text_files(read_binary_files(spark, folder, pattern), folder)


def decode_text_files(files: DataFrame, folder: str) -> DataFrame:
    """Decode binary files read from ``folder`` into the :func:`build_file_columns` columns and ``text``."""
    text = ltrim(col("content").cast("string"), lit("\N{BYTE ORDER MARK}")).alias(
        "text"
    )
    return files.select(
        *build_file_columns(files.sparkSession, folder, col("path")), text
    )


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
