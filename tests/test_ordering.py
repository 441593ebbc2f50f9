"""Tests for ordered operations on groups that are too large for a single task."""

from __future__ import annotations

import math

from pyspark.sql.functions import col, when

from tests.comparing import assert_same_rows
from wattloom.operators.ordering import (
    SLICE,
    UNSLICED_GROUP,
    split_into_batches,
    forward_fill,
    with_global_row_number,
    slice_groups,
)


def make_skewed_rows(spark):
    """Return a DataFrame in which a third of the rows have key 0 and all rows have the same time."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100 + 1) AS key", "0 AS time"
    )


def test_slices_only_large_groups_and_caps_slices_at_sqrt_of_group_size(
    spark, tiny_groups
):
    sliced = slice_groups(make_skewed_rows(spark), ["key"], ["time", "id"])
    slice_counts = sliced.rows.groupBy("key", SLICE).count().collect()
    assert sum(row["count"] for row in slice_counts) == 3000
    assert max(row["count"] for row in slice_counts) <= math.isqrt(1000)
    assert {row.key for row in slice_counts if row[SLICE] != UNSLICED_GROUP} == {0}


def test_forward_fill_propagates_across_all_null_slices(spark, tiny_groups):
    sliced = slice_groups(make_skewed_rows(spark), ["key"], ["time", "id"])
    filled_df = forward_fill(
        sliced,
        ["key"],
        ["time", "id"],
        {"seen": when(col("id").isin(30, 2400), col("id"))},
    )
    expected = [
        (n, None if n % 3 or n < 30 else 30 if n < 2400 else 2400) for n in range(3000)
    ]
    assert_same_rows(filled_df.select("id", "seen"), expected)


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = with_global_row_number(
        make_skewed_rows(spark).withColumn("rank", -col("id")),
        ["time", "rank"],
        "seq_no",
    )
    assert_same_rows(
        numbered_df.select("id", "seq_no"), [(n, 3000 - n) for n in range(3000)]
    )


def test_batches_contain_each_row_once_in_arrival_order(spark):
    batches = [
        sorted(row.id for row in batch.collect())
        for batch in split_into_batches(make_skewed_rows(spark), "id", 4)
    ]
    assert sum(batches, []) == list(range(3000))
    assert all(600 < len(batch) < 900 for batch in batches)
