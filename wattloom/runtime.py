"""Cluster runtime helpers: shared scratch space, reliable checkpoints and sizing settings."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

MAX_GROUP_ROWS_SETTING = "spark.wattloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
MAX_BROADCAST_ROWS = 200_000
_MAX_CONCURRENT_JOBS = 8

# Spark splits scans by size on disk, and an event takes only a few bytes, so one task could get tens of millions of
# rows. Spark also adds a 4 MB open cost per file, so by default a task reads at most 32 files of this row count.
SMALL_FILE_WRITE_OPTIONS = {"maxRecordsPerFile": 50_000}

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder, which lasts as
    long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="wattloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(
    rows: DataFrame, label: str, options: dict[str, object] | None = None
) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet so later scans can prune columns."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return a :func:`checkpoint` followed by numeric ``metrics`` observed in the same pass (0 for empty input)."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(metric.alias(str(i)) for i, metric in enumerate(metrics))
        )
    )
    return checkpointed, *(
        observation.get.get(str(i)) or 0 for i in range(len(metrics))
    )


def get_default_task_count(spark: SparkSession) -> int:
    """Return the partition count for small but compute-heavy stages that AQE would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return a multiple of the core count large enough that each task gets at most ``per_task`` of ``amount``."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(amount / per_task / cores))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if ``row_count`` is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def prepare_lookup_table(rows: DataFrame, entries: Column | None = None) -> DataFrame:
    """Prepare the small side of a skewed join. ``entries`` gives each row's size as a number of narrow rows.

    The table is checkpointed, counted and broadcast if small. Otherwise it gets a new shuffle, which AQE needs
    in order to split the hot keys on the other side.
    """
    return broadcast_if_small(
        *checkpoint_with_metrics(
            rows, count("*") if entries is None else F.sum(entries)
        )
    )


def use_all_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a batch scan ahead of expensive parsing, but only if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def run_concurrently(
    spark: SparkSession, calls: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so small jobs and straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        return [future.result() for future in futures]
