from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, read_records
from wattloom.llm import queries, vector_codes
from wattloom.llm.cover_tree import CoverTree
from wattloom.llm.tables import SCHEMAS
from wattloom.llm.vector_codes import quantize_vectors


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_lloyd(
    vectors: list[list[float]], parts: int = 8
) -> tuple[list[bytes], list[int], list[int]]:
    """Return codes, errors and codebooks from brute-force Lloyd's k-means. Expects vectors sorted by ID."""
    codes, errors, codebooks = [], 0, []
    for points in np.hsplit(np.floor(np.array(vectors) * 4096).astype(np.int64), parts):
        codebook = points[:16].copy()
        for _ in range(6):
            assignments = pairwise_squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(assignments):
                codebook[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codes.append(
            pairwise_squared_distances(points, codebook).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(points, codebook).min(axis=1)
        codebooks += codebook.ravel().tolist()
    return list(map(bytes, zip(*codes))), errors.tolist(), codebooks


def expected_report(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*sorted(rows, key=lambda row: row[0]))
    codes, errors, codebooks = reference_lloyd(vectors)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    encoded_rows = zip(ids, codes, errors, labels)
    return [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in encoded_rows
    ]


def test_query_matches_reference_lloyd(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_records(sample_dir, "embeddings")]
    assert_same_rows(queries.vector_codes(spark, sample_dir), expected_report(rows))


@pytest.mark.usefixtures("shuffled_lookups")
def test_multiple_blocks_with_skewed_vectors_null_labels_and_invalid_rows(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 16 * 150)
    matrix = np.random.default_rng(1).normal(size=(1500, 16))
    matrix[::3] = matrix[0]
    rows = [
        (n - 5, vector, [None, 7, 7, n][n % 4])
        for n, vector in enumerate(matrix.tolist())
    ]
    invalid_rows = [
        (-9, None, 7),
        *(
            (-10 - n, [x] + [0.0] * 15, 7)
            for n, x in enumerate([None, math.nan, -math.inf])
        ),
    ]
    frame(SCHEMAS["embeddings"], rows + invalid_rows).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(queries.vector_codes(spark, str(tmp_path)), expected_report(rows))


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 999),
    st.integers(1, 400),
    st.sampled_from([1, 2, 8, 60]),
    st.sampled_from([1, 3, 10**8]),
)
def test_cover_tree_assignments_match_brute_force(seed, num_points, dim, bound):
    rng = np.random.default_rng(seed)
    points = rng.integers(-bound, bound, (num_points, dim))
    centroids = rng.integers(-bound, bound, (16, dim))
    tree = CoverTree.from_arrow(CoverTree.build(points).to_arrow()[0])
    assignments, errors = tree.nearest(centroids)
    assert (
        assignments == pairwise_squared_distances(points, centroids).argmin(axis=1)
    ).all()
    assert (errors == pairwise_squared_distances(points, centroids).min(axis=1)).all()
    assert tree.totals(centroids).tolist() == [
        [*points[assignments == n].sum(axis=0), (assignments == n).sum()]
        for n in range(16)
    ]


def test_clusters_and_duplicates_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-4096, 4096, (16, 8))
    points = np.vstack(
        [
            centroids.repeat(500, axis=0) + rng.integers(-50, 50, (8000, 8)),
            np.zeros((4000, 8), int),
        ]
    )
    assigned_ranges = CoverTree.build(points).assign(centroids)
    assert assigned_ranges.size.sum() == len(points) and len(assigned_ranges.size) < 50


def test_handles_ragged_vectors_duplicates_null_ids_and_column_name_collisions(frame):
    rows = [(1, [0.5, -0.25, 1.0]), (1, [0.5, -0.25, 1.0]), (2, []), (None, [-0.0001])]
    df = frame(
        "vec_id long, embedding array<double>, code int, point int, row int",
        [(*r, 1, 2, 3) for r in rows],
    )
    codes, errors, codebooks = reference_lloyd(
        [vector + [0.0] * (4 - len(vector)) for _, vector in rows], parts=2
    )
    quantized = quantize_vectors(df, parts=2)
    assert quantized.rows.columns == ["vec_id", "point", "row", "code", "error"]
    assert_same_rows(
        quantized.rows,
        [
            (row[0], 2, 3, *code_and_error)
            for row, *code_and_error in zip(rows, codes, errors)
        ],
    )
    assert quantized.codebooks.ravel().tolist() == codebooks


def test_rejects_components_too_large_for_exact_arithmetic(frame):
    with pytest.raises(ValueError, match="lower the scale"):
        quantize_vectors(frame(SCHEMAS["embeddings"], [(1, [-1e300] * 8, 0)]))


def test_empty_table(spark, frame, tmp_path):
    frame(SCHEMAS["embeddings"], []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []
