"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    min_by,
    sha2,
    struct,
)
from xxhash import xxh64_intdigest

from wattloom.llm.byte_index import find_spanning_edges
from wattloom.llm.columns import (
    stashed_column_names,
    or_empty,
    restore_columns,
    stash_columns,
)
from wattloom.llm.components import connected_components
from wattloom.operators.lookup import USES, LookupTable
from wattloom.runtime import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_HASH_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than ``shingle_size``
    words forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash(or_empty(text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row, ignoring other columns.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is
    the smallest ``doc_id`` in the connected component. Texts are read once, in full, and never shuffled. Null and
    empty texts form one group, duplicate rows are preserved, and empty input returns an empty result. Rows with null
    ids are connected as usual, but ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_size).alias("fingerprint")
    )
    return group_fingerprints(checkpoint(fingerprints), max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Compute :func:`near_duplicate_groups` from a materialized ``doc_id, fingerprint`` table."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias(USES)
        )
    )
    roots = connected_components(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = checkpoint(
        distinct.join(roots, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col(USES) > 1))
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = duplicates.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias(USES)
    )
    members = (
        LookupTable(component_ids, "root")
        .attach_to(duplicates)
        .select("fingerprint", USES, "component_id")
    )
    grouped = LookupTable(members, "fingerprint").attach_to(
        fingerprints.select("doc_id", "fingerprint")
    )
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Rows sharing a ``doc_id`` (including null) are kept or dropped together, then deduplicated by text.
    """
    id_status = (
        near_duplicate_groups(documents, shingle_size, max_distance)
        .groupBy("doc_id")
        .agg(
            count("*").alias(USES),
            bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("stays"),
        )
    )
    duplicate_ids = LookupTable(
        id_status.filter(~col("stays") | (col(USES) > 1)), "doc_id"
    )
    flagged = duplicate_ids.attach_to_few(
        stash_columns(documents, doc_id=col("doc_id"), digest=sha2("text", 256))
    )
    result = flagged.filter(col("stays").isNull()).select(stashed_column_names(flagged))
    if not duplicate_ids.table.filter("stays").isEmpty():
        row = struct(stashed_column_names(flagged))
        deduplicated = (
            flagged.filter("stays")
            .groupBy("doc_id", "digest")
            .agg(min_by(row, row.cast("string")).alias("row"))
        )
        result = result.union(deduplicated.select("row.*"))
    return restore_columns(result, documents)


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
