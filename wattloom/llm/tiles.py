"""Tiled cross join of queries with a vector table, processed one pair of bounded-size blocks at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.runtime import get_default_task_count


def apply_to_tiles(
    rows: DataFrame,
    row_blocks: int,
    queries: DataFrame,
    query_blocks: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``kernel`` to every (row block, query block) pair, skipping pairs where either block is empty.

    Both sides are hash-partitioned into blocks by ``vec_id``, so a frequent label or vector cannot become a hot key.
    """
    num_partitions = min(
        get_default_task_count(rows.sparkSession), 4 * row_blocks * query_blocks
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        return (
            df.toDF(*df.columns)
            .withColumn(block_col, pmod(xxhash64("vec_id"), num_blocks).cast("int"))
            .withColumn(other_col, explode(sequence(lit(0), lit(num_other_blocks - 1))))
            .repartition(num_partitions, "row_block", "query_block")
            .groupBy("row_block", "query_block")
        )

    def run_kernel(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            kernel(row_block, query_block)
            if len(row_block) and len(query_block)
            else schema.empty_table()
        )

    row_tiles = group_by_tile(
        rows, "row_block", row_blocks, "query_block", query_blocks
    )
    query_tiles = group_by_tile(
        queries, "query_block", query_blocks, "row_block", row_blocks
    )
    return row_tiles.cogroup(query_tiles).applyInArrow(
        run_kernel, from_arrow_schema(schema)
    )
