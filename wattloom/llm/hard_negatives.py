"""Mine hard negatives: rows with a different label that score almost as high against an anchor as its positives.

A rotated vector decomposes into its *alignment* times its unit sign vector, plus an orthogonal *residual*.
Popcounts give the first term of an inner product, and the Cauchy-Schwarz inequality bounds the second. Every score
therefore has guaranteed lower and upper bounds, and pruning rows by those bounds never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    row_number,
    struct,
)

from wattloom.llm.arrays import padded_matrix, rows_to_bytes, iter_slices
from wattloom.llm.sign_codes import BitPlanes, code_words, pack_bits, random_rotation
from wattloom.llm.tiles import apply_to_tiles
from wattloom.llm.vectors import (
    extent_aggregates,
    is_finite,
    to_fixed_point,
    check_distance_overflow,
)
from wattloom.runtime import checkpoint

# Approximate maximum number of vector components per block of rows or anchors, regardless of table size.
BLOCK_COMPONENTS = 2**22
_PROBES_PER_RESULT = 16
_ROUNDING_MARGIN = 1e-9
_UNBOUNDED_RANGE = (-(2**62), 2**62)
_POSITIVES_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "positive_id", "positive_score"], pa.int64())
)
_NEGATIVES_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_POSITIVES_SCHEMA.names, "negative_id", "negative_score"], pa.int64()
    )
)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    band_pct: tuple[int, int] = (30, 90),
    seed: int = 0,
) -> DataFrame:
    """Mine hard negatives for each anchor-positive pair from ``vec_id, embedding, label`` rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down, and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, then ascending id. An anchor's ``positives`` are the top-ranked other
    rows with the same integer label. For each positive, up to ``negatives`` top-ranked rows are selected from those
    with a different label and a score within ``band_pct`` percent of the positive's score (inclusive).
    ``seed`` does not affect the result.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the smallest label and vector. Shorter vectors are zero-padded, and a zero vector scores 0.
    Other columns are ignored, and the output is empty if there are no anchors or pairs.
    """
    if positives < 1 or negatives < 1:
        raise ValueError("Ask for at least one positive and one negative.")
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite("embedding")
    ).select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        to_fixed_point("embedding", scale).alias("point"),
        is_anchor.alias("is_anchor"),
    )
    stats = valid_df.agg(
        F.count("*"), count_if("is_anchor"), *extent_aggregates("point")
    )
    row_count, anchor_count, dim, max_abs = stats.first()
    dim, max_abs = dim or 1, max_abs or 0
    check_distance_overflow(dim, max_abs)
    coder = VectorEncoder(
        random_rotation(dim, seed), np.int32 if dim * max_abs**2 < 2**31 else np.int64
    )

    row = struct("label", col("point").cast("array<int>").alias("point"), "is_anchor")
    deduplicated = (
        valid_df.groupBy("vec_id")
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
    )
    index = checkpoint(
        deduplicated.withColumn("code", coder.encode("point")).select(
            *deduplicated.columns, "code.*"
        )
    )

    # Anchors are the small side, so replicate them to every core. Rows are only replicated per full anchor block.
    anchor_blocks = max(1, math.ceil(anchor_count * dim / BLOCK_COMPONENTS))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = math.ceil(
        max(row_count * dim / BLOCK_COMPONENTS, parallelism / anchor_blocks)
    )
    scan_index = partial(apply_to_tiles, index.drop("is_anchor"), row_blocks)

    anchors = index.filter("is_anchor").select("vec_id", "label", "point")
    matches = scan_index(
        anchors,
        anchor_blocks,
        partial(_find_positives, coder, positives),
        _POSITIVES_SCHEMA,
    )
    pairs = _top_k_per_group(matches, ["anchor_id"], "positive", positives).groupBy(
        col("anchor_id").alias("vec_id")
    )
    anchor_positives = pairs.agg(
        collect_list(array("positive_id", "positive_score")).alias("positives")
    )
    kernel = partial(_find_negatives, coder, negatives, band_pct)
    matches = scan_index(
        anchors.join(anchor_positives, "vec_id"),
        anchor_blocks,
        kernel,
        _NEGATIVES_SCHEMA,
    )
    return _top_k_per_group(
        matches, ["anchor_id", "positive_id"], "negative", negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


@dataclass(frozen=True)
class VectorEncoder:
    """Sign-bit encoder holding the rotation shared by all codes and the narrowest integer type that fits any score."""

    rotation: np.ndarray
    score_type: type

    def encode(self, point: str) -> Column:
        """Encode a point as a struct of its packed sign ``bits``, ``alignment`` with them and ``residual`` norm."""

        @arrow_udf("bits binary, alignment double, residual double")
        def aligned_code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.codes, iter_slices(batches))

        return aligned_code(point)

    def codes(self, points: pa.Array) -> pa.StructArray:
        """Encode a batch of points as the structs described in :meth:`encode`."""
        rotated = self.matrix(points) @ self.rotation
        abs_values = np.abs(rotated)
        mean = abs_values.mean(axis=1)
        alignment = mean * math.sqrt(len(self.rotation))
        residual = np.linalg.norm(abs_values - mean[:, None], axis=1)
        fields = {
            "bits": rows_to_bytes(pack_bits(rotated > 0)),
            "alignment": alignment,
            "residual": residual,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def matrix(self, points: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert points to a zero-padded integer matrix with one row per point."""
        return padded_matrix(points, len(self.rotation), self.score_type)


class EncodedBlock:
    """One block of the index within a task, sorted by id."""

    def __init__(self, coder: VectorEncoder, rows: pa.Table) -> None:
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self._alignments = rows["alignment"].to_numpy()
        self._residuals = rows["residual"].to_numpy()
        self._words = code_words(rows["bits"])
        self._points = coder.matrix(rows["point"])
        self._rotation = coder.rotation

    def intervals(
        self, anchor: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated scores and their error bounds for the given rows, using only the codes."""
        query = BitPlanes.of(anchor @ self._rotation)
        norm = np.linalg.norm(anchor) * (1 + _ROUNDING_MARGIN)
        max_error = query.error + norm * _ROUNDING_MARGIN
        projections = query.products(self._words.take(rows, axis=1)) / math.sqrt(
            query.width
        )
        orthogonal_bounds = np.sqrt(
            norm * norm - np.maximum(np.abs(projections) - max_error, 0) ** 2
        )
        alignments = self._alignments[rows]
        return (
            alignments * projections,
            alignments * max_error + self._residuals[rows] * orthogonal_bounds,
        )

    def survivors(
        self,
        anchor: np.ndarray,
        rows: np.ndarray,
        bands: list[tuple[int, int]],
        count: int,
    ) -> np.ndarray:
        """Return the rows whose score bounds could place them in the top ``count`` of any band.

        A few rows estimated near the upper bound are scored exactly first. If at least ``count`` of them fall within
        a band, they tighten its lower bound.
        """
        estimates, error_bounds = self.intervals(anchor, rows)
        lower = min(low for low, _ in bands)
        upper = max(high for _, high in bands)
        if len(rows) > (probe_count := _PROBES_PER_RESULT * count):
            probes = np.argpartition(
                np.abs(estimates - min(upper, estimates.max())), probe_count
            )[:probe_count]
            scores = self._scores(anchor, rows[probes])
            top_per_band = [_top_k_in_band(scores, band, count) for band in bands]
            lower = min(
                scores[top[-1]] if len(top) == count else low
                for top, (low, _) in zip(top_per_band, bands)
            )
        return rows[
            (estimates + error_bounds >= lower) & (estimates - error_bounds <= upper)
        ]

    def best(
        self,
        anchor: np.ndarray,
        eligible: np.ndarray,
        bands: list[tuple[int, int]],
        count: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and exact scores of the top ``count`` eligible rows in each score band."""
        rows = self.survivors(anchor, np.flatnonzero(eligible), bands, count)
        scores = self._scores(anchor, rows)
        for band in bands:
            top_indices = _top_k_in_band(scores, band, count)
            yield self.ids[rows[top_indices]], scores[top_indices]

    def _scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", self._points.take(rows, axis=0), anchor).astype(
            np.int64
        )


def _top_k_in_band(scores: np.ndarray, band: tuple[int, int], count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores within a band, breaking ties by lowest index."""
    indices = np.flatnonzero((scores >= band[0]) & (scores <= band[1]))
    if len(indices) > count:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -count)[-count]
        ]
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _iter_anchors(
    coder: VectorEncoder, anchors: pa.Table
) -> Iterator[tuple[int, int, np.ndarray]]:
    return zip(
        anchors["vec_id"].to_numpy(),
        anchors["label"].to_numpy(),
        coder.matrix(anchors["point"]),
    )


def _find_positives(
    coder: VectorEncoder, count: int, rows: pa.Table, anchors: pa.Table
) -> pa.Table:
    block, matches = EncodedBlock(coder, rows), []
    for anchor_id, label, point in _iter_anchors(coder, anchors):
        ((ids, scores),) = block.best(
            point,
            (block.labels == label) & (block.ids != anchor_id),
            [_UNBOUNDED_RANGE],
            count,
        )
        matches.append(np.stack(np.broadcast_arrays(anchor_id, ids, scores)))
    return pa.table(list(np.hstack(matches)), schema=_POSITIVES_SCHEMA)


def _find_negatives(
    coder: VectorEncoder,
    count: int,
    band_pct: tuple[int, int],
    rows: pa.Table,
    anchors: pa.Table,
) -> pa.Table:
    block, matches = EncodedBlock(coder, rows), []
    for (anchor_id, label, point), positives in zip(
        _iter_anchors(coder, anchors), anchors["positives"]
    ):
        pairs = positives.as_py()
        bands = [
            (-(-band_pct[0] * score // 100), band_pct[1] * score // 100)
            for _, score in pairs
        ]
        for pair, (ids, scores) in zip(
            pairs, block.best(point, block.labels != label, bands, count)
        ):
            matches.append(np.stack(np.broadcast_arrays(anchor_id, *pair, ids, scores)))
    return pa.table(list(np.hstack(matches)), schema=_NEGATIVES_SCHEMA)


def _top_k_per_group(
    df: DataFrame, keys: list[str], prefix: str, count: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(keys).orderBy(desc(f"{prefix}_score"), f"{prefix}_id")
    )
    return df.withColumn("rank", rank).filter(col("rank") <= count)
