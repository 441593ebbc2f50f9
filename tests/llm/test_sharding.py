from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.comparing import assert_same_rows, to_records, read_records
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, has_python_stage
from wattloom.llm import queries
from wattloom.llm.sharding import assign_shards, write_shards
from wattloom.llm.tables import SCHEMAS

DOCUMENTS_SCHEMA = "doc_id long, source string"
SOURCES = ["hot"] * 701 + ["b"] * 300 + ["c"] * 300 + [None] * 99 + ["rare"] * 3


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_stratified_shards_query(spark, small_dir):
    shards = queries.stratified_shards(spark, small_dir)
    contents = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(small_dir, "documents")
    }
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents.items()
    ]
    assert_same_rows(
        shards.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert_balanced_and_contiguous(to_records(shards), 8)
    assert not has_python_stage(shards)


def test_null_text_has_size_one_and_checksum_zero(spark, frame, tmp_path):
    frame(SCHEMAS["documents"], [(1, None, None, None, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.stratified_shards(spark, str(tmp_path)).select("size", "text_crc32"),
        [(1, 0)],
    )


def test_shards_interleave_sources_and_preserve_source_proportions(
    frame, shuffled_lookups
):
    sort_key = shiftrightunsigned(xxhash64(lit(5), "doc_id"), 1)
    rows = to_records(
        assign_shards(
            frame(DOCUMENTS_SCHEMA, list(enumerate(SOURCES))).withColumn(
                "draw", sort_key
            ),
            7,
            seed=5,
        )
    )
    assert_balanced_and_contiguous(rows, 7)

    ids_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["draw"]):
        ids_by_source[row["source"]].append(row["doc_id"])
    interleaved = sorted(
        (Fraction(2 * rank + 1, 2 * len(ids)), source is None, source, doc_id)
        for source, ids in ids_by_source.items()
        for rank, doc_id in enumerate(ids)
    )
    ordered_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["doc_id"] for row in ordered_rows] == [
        doc_id for *_, doc_id in interleaved
    ]
    counts = Counter((row["shard"], row["source"]) for row in rows)
    assert all(
        abs(counts[shard, source] - len(ids) / 7) < 2
        for shard in range(7)
        for source, ids in ids_by_source.items()
    )


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(frame):
    rows = [
        (n % 3 or None, None, text, "mine", "old")
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 50_000)] * 2)
    ]
    documents = frame(
        f"{DOCUMENTS_SCHEMA}, text string, rank string, shard string", rows
    )
    assigned = assign_shards(documents, 3)
    assert_balanced_and_contiguous(to_records(assigned), 3)
    assert_same_rows(assigned.drop("shard", "slot"), [row[:-1] for row in rows])
    assert_same_rows(assign_shards(documents.repartition(3), 3), assigned)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(frame, count):
    rows = to_records(
        assign_shards(frame(DOCUMENTS_SCHEMA, [(n, "a") for n in range(count)]), 8)
    )
    assert len(rows) == count
    assert_balanced_and_contiguous(rows, 8)


def test_write_shards_sorts_by_slot_and_does_not_overwrite(frame, tmp_path):
    assigned = assign_shards(
        frame(DOCUMENTS_SCHEMA, list(enumerate(SOURCES[-200:]))), 2
    )
    write_shards(assigned, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(100))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(assigned, str(tmp_path / "shards"))
