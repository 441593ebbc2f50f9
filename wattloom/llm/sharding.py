"""Stratified sharding: split a corpus into equal-length shards that preserve its source proportions.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from wattloom.llm.columns import restore_columns, stash_columns
from wattloom.llm.prefix_scan import fraction_bucket, prefix_scan, shuffled_scan
from wattloom.operators.lookup import USES, LookupTable


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace zero-based ``shard`` and ``slot`` columns. Requires ``doc_id`` and ``source`` columns.

    Each source's rows are randomly ordered using ``seed``, and their ranks are scaled to fractions between 0 and 1.
    Sorting by that fraction interleaves the sources, so any contiguous range matches the overall mixture. The sorted
    rows are split into shards whose row counts differ by at most one, with consecutive slots in each shard.

    Null is treated as its own source and sorts last on ties. Null ids, duplicate texts and duplicate rows each get a
    slot. Some shards are empty if there are fewer rows than shards. The result is independent of partitioning. All
    columns are shuffled twice, so drop unneeded text columns first.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    ranked = shuffled_scan(
        stash_columns(documents, doc_id=col("doc_id"), source=col("source")),
        seed,
        rank=lit(1),
    )
    source_counts = LookupTable(
        ranked.groups.select("source", USES, col(USES).alias("source_rows")), "source"
    )
    scaled = source_counts.attach_to(ranked.rows).withColumn(
        "fraction", (col("rank") + 0.5) / col("source_rows")
    )
    bucket = fraction_bucket(documents.sparkSession, col("fraction"))
    interleaved = prefix_scan(
        scaled, [], bucket, ["fraction", asc_nulls_last("source")], {"place": lit(1)}
    ).rows

    total_rows = max(source_counts.total_uses, 1)
    sharded = interleaved.withColumn(
        "shard", expr(f"int(place * {num_shards} div {total_rows})")
    )
    shard_offset = expr(
        f"(bigint(shard) * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    return restore_columns(
        sharded.withColumn("slot", col("place") - shard_offset),
        documents,
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write rows to a new Parquet directory, partitioned by shard and sorted by slot across each shard's files."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
