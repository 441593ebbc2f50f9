"""Co-locate rows with the models they need, in buckets of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
)
from pyspark.sql.types import StructType

from wattloom.runtime import (
    broadcast_if_small,
    get_max_group_rows,
    checkpoint_with_metrics,
    get_default_task_count,
)

BUCKET = "bucket"

# Scoring costs far more per row than a window function, so buckets are smaller than groups by this factor.
_BUCKETS_PER_GROUP = 10
_REGISTRIES_PER_BUCKET = 24
_COPIES_PER_TASK = 16


class BucketAssignment:
    """Distributes rows evenly across buckets, based on the row ``count`` per ``registry_id``.

    Low-volume registries share a bucket to avoid the overhead of one call each. Hot registries are salted into
    shards assigned to different buckets, with their models replicated to each shard.
    """

    def __init__(self, counts_df: DataFrame) -> None:
        self.size = max(
            1, get_max_group_rows(counts_df.sparkSession) // _BUCKETS_PER_GROUP
        )
        # Above size**2 rows the shard size grows too; otherwise the replicated models would outweigh the rows.
        num_shards = (
            ceil(least(col("count") / self.size, sqrt("count")))
            .cast("int")
            .alias("shards")
        )
        (
            self._shards,
            num_registries,
            num_sharded,
            buckets_needed,
            self.greatest_load,
        ) = checkpoint_with_metrics(
            counts_df.select("registry_id", "count", num_shards),
            count("*"),
            count_if(col("shards") > 1),
            F.sum(least("shards", col("count") / self.size)),
            F.max("count"),
        )
        self._busy = broadcast_if_small(
            self._shards.filter(col("shards") > 1).drop("count"), num_sharded
        )
        self._count = math.ceil(
            max(1, buckets_needed, num_registries / _REGISTRIES_PER_BUCKET)
        )
        self._any_busy = num_sharded > 0

    def deal(self, df: DataFrame, lot: Column) -> DataFrame:
        """Assign each row a ``shard`` and ``bucket``. Rows with the same registry and salt (``lot``) are co-located."""
        if not self._any_busy:
            return self._place(df, lit(0))
        shard = coalesce(pmod(lot, col("shards")), lit(0))
        return self._place(df.join(self._busy, "registry_id", "left"), shard)

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate registry metadata rows to each ``shard`` and its ``bucket``, dropping unused registries."""
        active_df = df.join(self._shards.drop("count"), "registry_id")
        if self.greatest_load <= self.size * _COPIES_PER_TASK:
            return self._place(active_df, explode(sequence(lit(0), col("shards") - 1)))
        # Explode in two stages of sqrt(shards), repartitioning in between, so one task doesn't create every replica.
        stride = ceil(sqrt("shards")).cast("int")
        first_shard = col("first_shard")
        ranges_df = active_df.withColumn(
            "first_shard", explode(sequence(lit(0), col("shards") - 1, stride))
        )
        repartitioned_df = ranges_df.repartition(
            get_default_task_count(df.sparkSession), "registry_id", first_shard
        )
        shard_range = sequence(
            first_shard, least(first_shard + stride, col("shards")) - 1
        )
        return self._place(repartitioned_df, explode(shard_range)).drop("first_shard")

    def join(self, df: DataFrame, registries_df: DataFrame, lot: Column) -> DataFrame:
        """Assign rows to shards and left join them to ``registries_df`` on registry and shard (a salted join)."""
        return self.deal(df, lot).join(
            self.copy(registries_df).drop(BUCKET), ["registry_id", "shard"], "left"
        )

    def _place(self, df: DataFrame, shard: Column) -> DataFrame:
        bucket = expr(f"pmod(bigint(hash(registry_id)) + shard, {self._count})")
        return df.withColumn("shard", shard).withColumn(BUCKET, bucket).drop("shards")


def apply_cogrouped(
    rows_df: DataFrame,
    models_df: DataFrame,
    key: str,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup rows and models by ``key`` and apply ``kernel`` to each group.

    The partition count is fixed because adaptive query execution coalesces by size rather than compute cost, and
    would merge these small but expensive partitions.
    """

    def group_by_key(df: DataFrame) -> GroupedData:
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        return (
            df.toDF(*df.columns)
            .repartition(get_default_task_count(df.sparkSession), key)
            .groupBy(key)
        )

    return (
        group_by_key(rows_df)
        .cogroup(group_by_key(models_df))
        .applyInArrow(kernel, schema)
    )
