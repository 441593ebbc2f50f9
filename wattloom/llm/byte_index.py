"""Find 64-bit fingerprints within a small Hamming distance, using an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` have matching bytes in at least ``8 - d`` positions. The index has one
posting list per position and byte value. Within a list, matching bytes are counted for each pair, and only pairs that
reach that minimum are compared bit by bit.

Counting is quadratic in the list length, so lists are first intersected with those of later positions: always once,
then repeatedly while they remain long. A list that is still long once its key covers the minimum number of matching
bytes is split into tiles. Neither step introduces false negatives.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wattloom.operators.lookup import USES, LookupTable
from wattloom.runtime import checkpoint, get_default_task_count

FINGERPRINT_BYTES = 8
LONG_LIST_ENTRIES = 256
TILE_SIDE_ENTRIES = 1024


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``high > low`` spanning the connected components of distinct, near-duplicate ``fingerprint`` values.

    Each task emits a spanning forest instead of all pairs, so a dense cluster yields no more edges than postings.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"A byte index can find distances from 0 to {FINGERPRINT_BYTES - 1}, not {max_distance}."
        )
    return (
        _bounded_posting_lists(fingerprints, max_distance)
        .repartition(get_default_task_count(fingerprints.sparkSession), "list_id")
        .sortWithinPartitions("list_id")
        .mapInArrow(
            partial(_link_posting_lists, max_distance=max_distance),
            "high long, low long",
        )
    )


def _bounded_posting_lists(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build ``list_id, fingerprint`` postings where every near-duplicate pair shares a list. Colliding ids just merge."""
    min_matches = FINGERPRINT_BYTES - max_distance
    postings = fingerprints.select(
        "fingerprint", lit(0).alias("list_id"), lit(-1).alias("position")
    )
    short_lists = []
    for key_length in range(1, min_matches + 1):
        # A near-duplicate pair differs in at most max_distance bytes, which bounds the position of its next match.
        next_positions = sequence(
            col("position") + 1, lit(key_length - 1 + max_distance)
        )
        postings = postings.select(
            "fingerprint", "list_id", explode(next_positions).alias("position")
        ).withColumn(
            "list_id",
            xxhash64(
                "list_id",
                "position",
                expr("shiftright(fingerprint, 8 * position) & 255"),
            ),
        )
        if key_length == 1 < min_matches:
            continue
        lengths = postings.groupBy("list_id").agg(
            count("*").alias(USES), count("*").alias("entries")
        )
        long_lists = LookupTable(
            lengths.filter(col("entries") > LONG_LIST_ENTRIES), "list_id"
        )
        if long_lists.is_empty:
            break
        joined = long_lists.attach_to(postings)
        short_lists.append(joined.filter(col("entries").isNull()))
        postings = checkpoint(joined.filter(col("entries").isNotNull()))
    else:
        postings = _tile_posting_lists(postings)
    return reduce(
        DataFrame.union,
        (df.select("list_id", "fingerprint") for df in [*short_lists, postings]),
    )


def _tile_posting_lists(postings: DataFrame) -> DataFrame:
    """Hash each posting list into buckets and create one list (tile) per pair of buckets."""
    bucket_count = greatest(ceil(col("entries") / TILE_SIDE_ENTRIES), lit(2))
    bucket = pmod(xxhash64("fingerprint"), bucket_count)
    other_buckets = array_remove(sequence(lit(0), bucket_count - 1), bucket)
    paired = postings.select(
        "list_id",
        "fingerprint",
        bucket.alias("own"),
        explode(other_buckets).alias("other"),
    )
    return paired.withColumn(
        "list_id", xxhash64("list_id", least("own", "other"), greatest("own", "other"))
    )


def _link_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Emit edges from sorted postings. Each batch's last list is buffered, as it may continue in the next batch."""
    list_ids = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        list_ids = np.concatenate([list_ids, batch["list_id"]])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"]])
        last_list_start = np.searchsorted(list_ids, list_ids[-1])
        yield _spanning_forest(
            list_ids[:last_list_start], fingerprints[:last_list_start], max_distance
        )
        list_ids = list_ids[last_list_start:]
        fingerprints = fingerprints[last_list_start:]
    yield _spanning_forest(list_ids, fingerprints, max_distance)


def _spanning_forest(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Filter, verify and union candidate pairs across all lists at once, by increasing offset between postings."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    list_ends = np.searchsorted(list_ids, list_ids, side="right")
    left = np.arange(len(list_ids))
    for offset in itertools.count(1):
        left = left[left + offset < list_ends[left]]
        if not len(left):
            break
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        is_candidate = matching_bytes >= FINGERPRINT_BYTES - max_distance
        verified = left[is_candidate][
            np.bitwise_count(diff_bits[is_candidate]) <= max_distance
        ]
        _union_sets(roots, node_indices[verified], node_indices[verified + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[non_roots], "low": nodes[roots[non_roots]]})


def _union_sets(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing paths so every node points to its set's smallest node."""
    while (is_disjoint := roots[first] != roots[second]).any():
        first = roots[first[is_disjoint]]
        second = roots[second[is_disjoint]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
