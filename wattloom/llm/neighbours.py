"""Approximate nearest neighbour search by inner product, using binary quantisation (RaBitQ; Gao and Long, 2024).

Each vector is centred, randomly rotated and quantised to its sign bits. One scalar per vector turns the bits into an
unbiased inner product estimate, and a second bounds the estimation error. Queries are scanned against these codes
only. The full vectors are shuffled once, to rerank the candidates that the error bounds cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exists,
    lag,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from wattloom.llm.arrays import padded_matrix, rows_to_bytes
from wattloom.llm.code_scan import CodeScanner
from wattloom.llm.gap_lists import decode_gaps, encode_gaps
from wattloom.llm.sign_codes import pack_bits, random_rotation
from wattloom.llm.tiles import apply_to_tiles
from wattloom.llm.vectors import is_finite
from wattloom.runtime import checkpoint, checkpoint_with_metrics, get_default_task_count

# Block sizes that bound per-task memory regardless of table size: 64-bit words per code block, queries per query
# block, and components per vector block.
BLOCK_WORDS = 2**19
QUERIES_PER_BLOCK = 2**10
BLOCK_COMPONENTS = 2**22
_MIN_BLOCKS = 8
_GROUPS_PER_NEIGHBOUR = 64
_CODE_FIELDS = ["bits", "scale", "error"]


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser holding the centroid and rotation matrix shared by all codes in an index."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, embedding: str) -> Column:
        """Encode a vector as a struct of packed ``bits``, estimator ``scale`` and ``error`` per unit of query norm."""

        @arrow_udf("bits binary, scale double, error double")
        def one_bit_code(vectors: pa.Array) -> pa.Array:
            rotated = (self.matrix(vectors) - self.centre) @ self.rotation
            squared_norms = (rotated * rotated).sum(axis=1)
            l1_norms = np.abs(rotated).sum(axis=1)
            scales = squared_norms / np.where(l1_norms, l1_norms, 1)
            width = len(self.centre)
            errors = np.sqrt(
                np.maximum(scales * scales * width - squared_norms, 0)
                / max(width - 1, 1)
            )
            return pa.StructArray.from_arrays(
                [rows_to_bytes(pack_bits(rotated > 0)), scales, errors], _CODE_FIELDS
            )

        return one_bit_code(embedding)

    def candidates(
        self, codes: pa.Table, queries: pa.Table, k: int, deviations: float
    ) -> pa.Table:
        """Return the delta-encoded candidate positions (``places``) for each query and vector block.

        A vector is a candidate if its upper bound reaches the k-th largest lower bound. Estimates omit the centroid
        term and the query norm, which shift and scale all of a query's scores equally.
        """
        codes = codes.sort_by([("block", "ascending"), ("place", "ascending")])
        scanner = CodeScanner(codes["bits"])
        block_ids = codes["block"].to_numpy()
        positions = codes["place"].to_numpy()
        scales = codes["scale"].to_numpy()
        errors = codes["error"].to_numpy()
        # Only relative values matter, so normalise them to fit in float32 regardless of the vector norms.
        steps, margins = np.float32(
            [scales * scanner.step, deviations * errors + scales * scanner.rounding]
            / _max_abs_scale(scales)
        )
        query_indices = []
        candidate_blocks = []
        gap_lists = []
        for query_idx, products in enumerate(
            scanner.products(self.matrix(queries["embedding"]) @ self.rotation)
        ):
            estimates = products * steps
            selected = np.flatnonzero(
                estimates + margins >= _kth_largest_lower_bound(estimates - margins, k)
            )
            offsets = np.flatnonzero(
                np.diff(block_ids[selected], prepend=-1, append=-1) != 0
            )
            query_indices += [query_idx] * (len(offsets) - 1)
            candidate_blocks += block_ids[selected[offsets[:-1]]].tolist()
            gap_lists += encode_gaps(positions[selected], offsets)
        query_ids = queries["vec_id"].take(query_indices)
        query_vectors = queries["embedding"].take(query_indices)
        return pa.table(
            [query_ids, query_vectors, candidate_blocks, gap_lists],
            schema=_candidate_schema(query_vectors.type),
        )

    def rerank(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the exact top ``k`` of each candidate list. Each block's vector rows must precede its query rows."""
        for (_, is_query), runs in groupby(_runs(batches), key=lambda run: run[0]):
            if not is_query:
                block = _VectorBlock(
                    pa.Table.from_batches([batch for _, batch in runs]),
                    len(self.centre),
                )
                continue
            for _, batch in runs:
                yield block.best(
                    batch["vec_id"].to_numpy(),
                    self.matrix(batch["embedding"]),
                    batch["places"],
                    k,
                )

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a zero-padded matrix with one row per vector."""
        return padded_matrix(vectors, len(self.centre), np.float64)


@dataclass(frozen=True)
class BitIndex:
    """A binary-quantised vector index: checkpointed ``rows``, the row count and the quantiser.

    Each row has ``vec_id, embedding, bits, scale, error``, a ``block`` id and ``place``, its position in the block by id.
    """

    rows: DataFrame
    row_count: int
    quantiser: Quantiser


def build_index(vectors: DataFrame, seed: int = 0) -> BitIndex:
    """Build an index from all valid ``vec_id, embedding`` rows, without sampling. Other columns are ignored.

    A row is dropped if its id is null, or its vector is null, all zeros, or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    valid_df = _filter_valid_vectors(vectors)
    component_stats_df = (
        valid_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum("col"), count("*"))
    )
    _, sums, counts = component_stats_df.toArrow().sort_by("pos").to_pydict().values()
    row_count = max(counts, default=0)
    # Round away floating-point differences caused by summation order, so that reruns produce the same codes.
    centroid = np.array([float(f"{total / row_count:.6g}") for total in sums] or [0.0])
    quantiser = Quantiser(centroid, random_rotation(len(centroid), seed))

    num_blocks = max(
        _MIN_BLOCKS, math.ceil(row_count * len(centroid) / BLOCK_COMPONENTS)
    )
    block_window = Window.partitionBy("block").orderBy("vec_id", "embedding")
    partitioned_df = (
        valid_df.withColumn("block", pmod(F.hash("vec_id"), num_blocks))
        .withColumn(
            "is_repeat", lag("vec_id").over(block_window).eqNullSafe(col("vec_id"))
        )
        .where("NOT is_repeat")
        .withColumn("place", row_number().over(block_window) - 1)
    )
    # Encode last: a UDF between the two windows would hide their partitioning and shuffle the vectors twice.
    encoded_df = partitioned_df.withColumn("code", quantiser.encode("embedding"))
    return BitIndex(
        checkpoint(
            encoded_df.select("vec_id", "embedding", "code.*", "block", "place")
        ),
        row_count,
        quantiser,
    )


def search(
    index: BitIndex, queries: DataFrame, k: int, deviations: float = 1.5
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbours of each ``vec_id, embedding`` query.

    ``score`` is the exact double-precision inner product, with ties broken by the smaller id. A query never matches
    its own id, and matches all other vectors if there are fewer than ``k``. A true neighbour is missed only if an
    estimate is off by more than ``deviations`` standard errors. Queries are validated as in :func:`build_index` and
    may have any length. The result is empty if there are no queries or the index is empty.

    Every pair of query block and code block is processed in a task of bounded size. Code blocks depend only on the
    index, so the result is independent of the cluster configuration.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    spark = queries.sparkSession
    quantiser = index.quantiser
    width = len(quantiser.centre)
    deduplicated_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.slice(F.min("embedding"), 1, width).alias("embedding"))
    )
    queries, query_count = checkpoint_with_metrics(deduplicated_df, count("*"))
    num_code_blocks = max(
        1, math.ceil(index.row_count * math.ceil(width / 64) / BLOCK_WORDS)
    )
    num_query_blocks = math.ceil(
        max(
            query_count / QUERIES_PER_BLOCK,
            spark.sparkContext.defaultParallelism / num_code_blocks,
        )
    )

    # Only the first k duplicates of a vector can reach the top k. Keep one extra, as one may be the query itself.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("embedding"), *_CODE_FIELDS).orderBy("vec_id")
    )
    codes_df = (
        index.rows.withColumn("copy_no", duplicate_rank)
        .where(col("copy_no") <= k + 1)
        .drop("embedding", "copy_no")
    )
    select_candidates = partial(quantiser.candidates, k=k + 1, deviations=deviations)
    schema = _candidate_schema(to_arrow_type(queries.schema["embedding"].dataType))
    candidates_df = apply_to_tiles(
        codes_df, num_code_blocks, queries, num_query_blocks, select_candidates, schema
    )

    reranked_df = (
        candidates_df.unionByName(
            index.rows.select("vec_id", "embedding", "block"), allowMissingColumns=True
        )
        .repartition(get_default_task_count(spark), "block")
        .sortWithinPartitions("block", col("places").isNotNull())
        .mapInArrow(
            partial(quantiser.rerank, k=k), "query_id long, vec_id long, score double"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return reranked_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _candidate_schema(vector_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": vector_type,
            "block": pa.int32(),
            "places": pa.binary(),
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector. Float32 vectors aren't upcast until a task uses them."""
    ((_, input_type),) = vectors.select("embedding").dtypes
    storage_type = input_type if input_type == "array<float>" else "array<double>"
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(storage_type)
    )
    is_nonzero = exists("embedding", lambda component: component != 0)
    return typed_df.where(
        col("vec_id").isNotNull() & is_finite("embedding") & is_nonzero
    )


def _kth_largest_lower_bound(values: np.ndarray, k: int) -> float:
    """Return a cheap lower bound on the k-th largest value: the k-th largest of the per-group maxima."""
    num_groups = _GROUPS_PER_NEIGHBOUR * k
    aligned_length = len(values) - len(values) % num_groups
    maxima = np.append(
        values[:aligned_length].reshape(-1, num_groups).max(axis=0, initial=-np.inf),
        values[aligned_length:],
    )
    return np.partition(maxima, -k)[-k]


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield ``((block, is_query), rows)`` for each run of consecutive rows in a batch that share that key."""
    for batch in batches:
        keys = 2 * batch["block"].to_numpy().astype(np.int64) + np.asarray(
            batch["places"].is_valid()
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(batch)]
        ):
            yield divmod(keys[start], 2), batch[start:end]


def _max_abs_scale(values: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return the maximum absolute value for use as a divisor, or 1 if all values are zero."""
    max_abs = np.maximum(
        values.max(axis, keepdims=True), -values.min(axis, keepdims=True)
    )
    return np.where(max_abs, max_abs, 1)


class _VectorBlock:
    """A task-local block of vectors, indexed by position and kept in their storage precision."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        ids = rows["vec_id"].to_numpy()
        float_info = np.finfo(rows["embedding"].type.value_type.to_pandas_dtype())
        sort_order = ids.argsort()
        self._ids = ids[sort_order]
        self._vectors = padded_matrix(rows["embedding"], width, float_info.dtype)[
            sort_order
        ]
        # Maximum rounding error between two approximate scores, for a query with an L1 norm of at most 1.
        self._doubt = (
            2
            * (width + 2)
            * (float_info.eps * _max_abs_scale(self._vectors).item() + float_info.tiny)
        )

    def best(
        self, query_ids: np.ndarray, targets: np.ndarray, gap_lists: pa.Array, k: int
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` candidates, pruning first by approximate score with a rounding tolerance."""
        scaled_queries = (
            targets / _max_abs_scale(targets, axis=1) / (2 * targets.shape[1])
        ).astype(self._vectors.dtype)
        top_positions, top_scores = [], []
        for query_id, query_vector, scaled_query, gaps in zip(
            query_ids, targets, scaled_queries, gap_lists.to_pylist()
        ):
            positions = decode_gaps(gaps)
            if len(positions) > k + 1:
                approx_scores = self._vectors.take(positions, axis=0) @ scaled_query
                positions = positions[
                    approx_scores
                    >= np.partition(approx_scores, -k - 1)[-k - 1] - self._doubt
                ]
            positions = positions[self._ids[positions] != query_id]
            # Sum row by row, as a matrix product may round identical vectors differently.
            scores = (self._vectors.take(positions, axis=0) * query_vector).sum(axis=1)
            top_k = (-scores).argsort(kind="stable")[:k]
            top_positions.append(positions[top_k])
            top_scores.append(scores[top_k])
        repeated_query_ids = np.repeat(query_ids, list(map(len, top_positions)))
        columns = [
            repeated_query_ids,
            self._ids[np.concatenate(top_positions)],
            np.concatenate(top_scores),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])
