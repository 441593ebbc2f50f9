"""Distributed running aggregates over groups of any size, without shuffling a whole group to one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from wattloom.functions.projection import alias_columns
from wattloom.llm.columns import stashed_column_names
from wattloom.operators.lookup import USES, LookupTable
from wattloom.runtime import get_default_task_count

_BUCKETS_PER_TASK = 8
_DOUBLE_BITS = 53


@dataclass(frozen=True)
class ScanResult:
    """The scanned ``rows``, plus ``groups``: one row per group with its row count (``uses``) and totals."""

    rows: DataFrame
    groups: DataFrame


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order_by: list[Column | str],
    sums: dict[str, Column],
    maxima: dict[str, Column] | None = None,
) -> ScanResult:
    """Add running ``sums`` (initially 0) and ``maxima`` (initially null) over the preceding rows of each group.

    ``bucket`` splits a group into contiguous ranges and must be non-decreasing along ``order_by``. Each bucket is
    scanned independently, then offset by a second scan over one pre-aggregated row per bucket. No sampling is
    involved, so task retries produce the same rows.
    """
    maxima = maxima or {}
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate.over(preceding) for name, aggregate in aggregates.items()
        }

    bucketed_df = df.withColumns({"_bucket": bucket} | sums | maxima)
    bucket_totals_df = bucketed_df.groupBy(*keys, "_bucket").agg(
        count("*").alias(USES), *alias_columns(aggregates)
    )
    offset = struct(
        *alias_columns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy("_bucket"))
        )
    )
    offset_lookup = LookupTable(
        bucket_totals_df.select(
            *keys,
            "_bucket",
            USES,
            offset.alias("_start"),
            struct(*aggregates).alias("_own"),
        ),
        *keys,
        "_bucket",
    )
    local_scan_df = bucketed_df.withColumns(
        aggregate_preceding(Window.partitionBy(*keys, "_bucket").orderBy(*order_by))
    )
    global_scan_df = offset_lookup.attach_to(local_scan_df).withColumns(
        {name: zeroifnull(name) + zeroifnull(f"_start.{name}") for name in sums}
        | {name: greatest(name, f"_start.{name}") for name in maxima}
    )
    groups_df = (
        offset_lookup.table.select(*keys, USES, "_own.*")
        .groupBy(*keys)
        .agg(F.sum(USES).alias(USES), *alias_columns(aggregates))
    )
    return ScanResult(global_scan_df.drop("_bucket", "_start", "_own"), groups_df)


def fraction_bucket(spark: SparkSession, fraction: Column) -> Column:
    """Map a fraction uniformly distributed between 0 and 1 to a bucket id, with several buckets per task."""
    return floor(fraction * (_BUCKETS_PER_TASK * get_default_task_count(spark)))


def shuffled_scan(documents: DataFrame, seed: int, **sums: Column) -> ScanResult:
    """Run :func:`prefix_scan` per ``source``, in a pseudorandom order determined by the seed and ``doc_id``.

    Ties on ``doc_id`` are broken by the stashed columns, so only identical rows can be reordered between runs.
    """
    random_key = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _DOUBLE_BITS)
        / 2**_DOUBLE_BITS
    )
    order_by = [
        random_key,
        "doc_id",
        xxhash64(struct(stashed_column_names(documents)).cast("string")),
    ]
    return prefix_scan(
        documents,
        ["source"],
        fraction_bucket(documents.sparkSession, random_key),
        order_by,
        sums,
    )
