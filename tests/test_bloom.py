"""Tests that the Bloom filter has no false negatives, regardless of its size."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from wattloom.operators import bloom, lookup
from wattloom.operators.bloom import BloomFilter
from wattloom.operators.lookup import LookupTable


@pytest.mark.parametrize(
    ("max_pages", "most_false"),
    [(bloom.MAX_PAGES, 0.02), (1, 1.0)],
    ids=["roomy", "full"],
)
def test_no_false_negatives_and_absent_is_complement_of_possible(
    spark, monkeypatch, max_pages, most_false
):
    monkeypatch.setattr(bloom, "MAX_PAGES", max_pages)
    df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS key", "id % 5 = 0 AS is_member"
    )
    bloom_filter = BloomFilter(df.filter("is_member").select("key"), 20_000)
    match_counts = dict(
        bloom_filter.possible(df).groupBy("is_member").count().collect()
    )
    assert match_counts[True] == 20_000 and match_counts[False] < most_false * 80_000
    assert bloom_filter.absent(df).count() == 80_000 - match_counts[False]


def test_empty_filter_matches_no_keys(spark):
    empty_filter = BloomFilter(spark.range(0), 0)
    assert (
        empty_filter.possible(spark.range(9)).isEmpty()
        and empty_filter.absent(spark.range(9)).count() == 9
    )


def test_large_lookup_shuffles_only_possible_matches(spark, monkeypatch):
    shuffled_counts = []
    original_attach_to = LookupTable.attach_to
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        LookupTable,
        "attach_to",
        lambda self, df: shuffled_counts.append(df.count())
        or original_attach_to(self, df),
    )
    lookup_table = LookupTable(
        spark.range(0, 5000, 50).selectExpr("id", "1 AS uses", "-id AS mark"), "id"
    )
    joined = lookup_table.attach_to_few(spark.range(5000).selectExpr("int(id) AS id"))
    assert_same_rows(joined, [(n, None if n % 50 else -n) for n in range(5000)])
    assert 100 <= shuffled_counts[0] < 150
