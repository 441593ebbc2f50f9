"""Order-dependent operations that stay parallel with skewed keys or a global ordering."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    last,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from wattloom.runtime import (
    broadcast_if_small,
    checkpoint,
    get_max_group_rows,
    checkpoint_with_metrics,
    get_default_task_count,
    estimate_task_count,
)

SLICE = "slice_no"
POSITION = "sorted_position"
UNSLICED_GROUP = -1
SORTED_ROWS_PER_TASK = 500_000

# monotonically_increasing_id() stores the row offset within a partition in these low bits and the partition ID above.
_POSITION_BITS = 33


@dataclass(frozen=True)
class SlicedRows:
    """Rows with a ``slice_no`` that splits oversized groups into contiguous slices. Smaller groups are not split.

    Rows in oversized groups also have a ``sorted_position`` that increases monotonically with the sort order.
    """

    rows: DataFrame
    any_cut: bool


def with_global_row_number(df: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Add a 1-based global row number without moving all rows to one partition. ``order_by`` must be a unique key.

    Rows are range-partitioned and sorted, then offset by the total row count of the preceding partitions. The
    result preserves that order within and across partitions.
    """
    sorted_df = _sorted_with_position(df, order_by)
    with_partition_id = sorted_df.withColumn(
        "_range", shiftright(POSITION, _POSITION_BITS)
    )
    sizes = with_partition_id.groupBy("_range").count().toArrow().sort_by("_range")
    offsets = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": sizes["_range"], "_start": offsets})
    )
    return (
        with_partition_id.join(broadcast_if_small(offsets_df, len(offsets)), "_range")
        .withColumn(name, col("_start") + col(POSITION) % 2**_POSITION_BITS + 1)
        .select(*df.columns, name)
    )


def deduplicate_and_sort(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Deduplicate rows and sort them into balanced range partitions with a single shuffle.

    Clustering rows by the leading sort columns makes partial aggregation on those columns more effective and
    improves compression in later writes and shuffles.
    """
    task_count = estimate_task_count(df.sparkSession, df.count(), SORTED_ROWS_PER_TASK)
    return (
        df.repartitionByRange(task_count, *order_by)
        .distinct()
        .sortWithinPartitions(*order_by)
    )


def slice_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    *,
    slice_rows: int = 0,
    sizes: DataFrame | None = None,
) -> SlicedRows:
    """Split each group that is too large for one task into contiguous slices ordered by ``order_by``.

    Oversized groups are detected with one pre-aggregated count. Pass ``sizes`` if a cheaper estimate of each key's
    ``count`` is available. Only rows in oversized groups are globally sorted, which keeps slices balanced regardless
    of how the sort columns are distributed. The slice size is ``slice_rows``, defaulting to the maximum group size.
    For very large groups it grows to the square root of their total row count, which also bounds the slice count.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    sizes = df.groupBy(keys).count() if sizes is None else sizes
    skewed_groups, group_count, row_count = checkpoint_with_metrics(
        sizes.filter(col("count") > max_rows), count("*"), F.sum("count")
    )
    unsliced = as_single_slice(df)
    if not group_count:
        return unsliced
    skewed_keys = broadcast_if_small(skewed_groups.select(keys), group_count)
    sorted_df = _sorted_with_position(
        df.join(skewed_keys, keys, "left_semi"), [*keys, *order_by]
    )
    sliced = sorted_df.withColumn(
        SLICE,
        expr(f"{POSITION} div {max(slice_rows or max_rows, math.isqrt(row_count))}"),
    )
    return SlicedRows(
        unsliced.rows.join(skewed_keys, keys, "left_anti").unionByName(sliced),
        any_cut=True,
    )


def as_single_slice(df: DataFrame) -> SlicedRows:
    """Treat each group as a single slice. Use when all groups are known to fit in one task."""
    unsliced = df.selectExpr(
        "*", f"bigint({UNSLICED_GROUP}) AS {SLICE}", f"bigint(NULL) AS {POSITION}"
    )
    return SlicedRows(unsliced, any_cut=False)


def forward_fill(
    sliced: SlicedRows, keys: list[str], order_by: list[str], values: dict[str, Column]
) -> DataFrame:
    """Add a column per named expression with its last non-null value in the group, up to and including each row.

    One window fills within each slice. A second window, over one summary row per slice, carries values forward
    from preceding slices.
    """
    slice_key = [*keys, SLICE]
    df = sliced.rows.withColumns(values)
    fill_window = (
        Window.partitionBy(slice_key)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = df.withColumns(
        {name: last(name, ignorenulls=True).over(fill_window) for name in values}
    )
    if not sliced.any_cut:
        return filled

    last_values = [
        expr(f"max_by({name}, nvl2({name}, {POSITION}, NULL)) AS {name}")
        for name in values
    ]
    slice_summaries = (
        df.filter(col(SLICE) != UNSLICED_GROUP).groupBy(slice_key).agg(*last_values)
    )
    carry_window = (
        Window.partitionBy(keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = struct(
        *(
            last(name, ignorenulls=True).over(carry_window).alias(name)
            for name in values
        )
    )
    return (
        filled.join(
            slice_summaries.select(*slice_key, carried_values.alias("_inherited")),
            slice_key,
            "left",
        )
        .withColumns({name: coalesce(name, col("_inherited")[name]) for name in values})
        .select(filled.columns)
    )


def split_into_batches(
    df: DataFrame, id_column: str, batch_count: int
) -> list[DataFrame]:
    """Split a DataFrame into ``batch_count`` batches covering consecutive, equal-width ranges of ``id_column``."""
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None or batch_count < 2:
        return [df]
    bounds = [
        min_id + (max_id - min_id) * batch // batch_count
        for batch in range(1, batch_count)
    ]
    row_id = col(id_column)
    middle_batches = [
        df.filter((row_id > low) & (row_id <= high))
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        df.filter(row_id <= bounds[0]),
        *middle_batches,
        df.filter(row_id > bounds[-1]),
    ]


def _sorted_with_position(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a position that increases with ``order_by``.

    The result is checkpointed because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(
        get_default_task_count(df.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    return checkpoint(sorted_df.withColumn(POSITION, monotonically_increasing_id()))
