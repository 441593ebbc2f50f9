"""Product quantisation: compress vectors to one byte per subvector, with codebooks trained on the full dataset.

Cover trees are built once per partition and checkpointed. Each iteration of Lloyd's algorithm is then a single scan
of the trees, in which each task emits only a sum and a count per centroid. Vectors are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct
from pyspark.sql.types import ArrayType, StructType

from wattloom.llm.arrays import rebatch, padded_matrix, rows_to_bytes
from wattloom.llm.columns import (
    stashed_column_names,
    stashed_name,
    restore_columns,
    stash_columns,
)
from wattloom.llm.cover_tree import TREE_TYPE, CoverTree
from wattloom.llm.vectors import (
    extent_aggregates,
    is_finite,
    to_fixed_point,
    check_distance_overflow,
)
from wattloom.runtime import checkpoint

# Partitions with more vector components than this are split into blocks with separate trees, to bound task memory.
BLOCK_COMPONENTS = 2**20


@dataclass(frozen=True)
class QuantizedVectors:
    """The encoded ``rows`` and the integer ``codebooks``, indexed by subvector, centroid and dimension."""

    rows: DataFrame
    codebooks: np.ndarray


def quantize_vectors(
    vectors: DataFrame,
    *,
    scale: int = 4096,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> QuantizedVectors:
    """Replace each row's ``embedding`` with a binary ``code`` and its quantisation ``error``.

    Components are multiplied by ``scale`` and floored, and each vector is split into ``parts`` equal subvectors.
    Codebooks are initialised from the rows with the smallest ``vec_id``. Each iteration assigns every subvector to
    its nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to the floored mean.
    ``code`` holds the final centroid index of each subvector and ``error`` the sum of their squared distances.
    Results are exact and independent of partitioning.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors are zero-padded to the
    maximum length, rounded up to a multiple of ``parts``. Rows are not deduplicated; during initialisation, ties on
    id are broken by vector and null ids sort last. With fewer rows than ``entries`` the codebooks have one centroid
    per row, and empty input gives empty output. Other columns are preserved unless named ``code`` or ``error``.
    """
    if not 1 <= entries <= 256 or parts < 1:
        raise ValueError(
            "A code needs at least one part, and a codebook from 1 to 256 entries."
        )
    valid_df = vectors.filter(is_finite("embedding"))
    stashed_df = stash_columns(
        valid_df, vec_id=col("vec_id"), point=to_fixed_point("embedding", scale)
    )
    passthrough_cols = stashed_column_names(
        stashed_df.drop(stashed_name(valid_df, "embedding"))
    )

    max_length, max_magnitude = stashed_df.agg(*extent_aggregates("point")).first()
    width = parts * max(1, math.ceil((max_length or 0) / parts))
    check_distance_overflow(width, max_magnitude or 0)
    seeds = (
        stashed_df.orderBy(asc_nulls_last("vec_id"), "point")
        .limit(entries)
        .select("point")
        .toArrow()
    )
    codebooks = np.stack(
        np.hsplit(padded_matrix(seeds["point"], width, np.int64), parts)
    )

    points_df = stashed_df.select(struct(passthrough_cols).alias("row"), "point")
    row_type = points_df.schema["row"].dataType
    forest_schema = StructType.fromDDL(f"trees array<{TREE_TYPE}>").add(
        "rows", ArrayType(row_type)
    )
    forests_df = checkpoint(
        points_df.mapInArrow(
            partial(_build_cover_trees, width=width, parts=parts), forest_schema
        )
    )
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _update_codebooks(codebooks, forests_df)

    encoded_schema = StructType.fromDDL("code binary, error long").add("row", row_type)
    encoded_df = forests_df.mapInArrow(
        partial(_encode_batches, codebooks=codebooks), encoded_schema
    )
    return QuantizedVectors(
        restore_columns(
            encoded_df.select("row.*", "code", "error"), valid_df, "code", "error"
        ),
        codebooks,
    )


def _update_codebooks(codebooks: np.ndarray, forests: DataFrame) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm on all codebooks. The driver collects only codebook-sized totals."""
    parts, entries, part_width = codebooks.shape
    shape = parts, entries, part_width + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for trees in (trees for batch in batches for trees in batch["trees"]):
            totals += [
                CoverTree.from_arrow(tree).totals(codebook)
                for tree, codebook in zip(trees, codebooks)
            ]
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    partial_totals_df = forests.select("trees").mapInArrow(
        aggregate_partition, "slot long, total long"
    )
    slot_totals = (
        partial_totals_df.groupBy("slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("slot")
    )
    sums, counts = np.split(
        slot_totals["total"].to_numpy().reshape(shape), [part_width], axis=2
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _build_cover_trees(
    batches: Iterator[pa.RecordBatch], width: int, parts: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, max(1, BLOCK_COMPONENTS // width)):
        subvectors = np.hsplit(padded_matrix(block["point"], width, np.int64), parts)
        trees = pa.concat_arrays(
            [
                CoverTree.build(np.ascontiguousarray(points)).to_arrow()
                for points in subvectors
            ]
        )
        rows = pa.ListArray.from_arrays([0, len(block)], block["row"].combine_chunks())
        yield pa.record_batch(
            {"trees": pa.ListArray.from_arrays([0, parts], trees), "rows": rows}
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for trees, rows in zip(batch["trees"], batch["rows"]):
            labels, errors = zip(
                *(
                    CoverTree.from_arrow(tree).nearest(codebook)
                    for tree, codebook in zip(trees, codebooks)
                )
            )
            codes = rows_to_bytes(np.column_stack(labels).astype(np.uint8))
            yield pa.record_batch(
                {"code": codes, "error": sum(errors), "row": rows.values}
            )
