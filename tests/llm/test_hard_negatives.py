from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from wattloom.llm import hard_negatives, queries, queries_sql
from wattloom.llm.hard_negatives import EncodedBlock, VectorEncoder, mine_hard_negatives
from wattloom.llm.sign_codes import random_rotation
from wattloom.llm.tables import SCHEMAS, read_table


def run_reference_sql(embeddings: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        return (
            connection.register("labelled", embeddings)
            .sql(queries_sql.HARD_NEGATIVES)
            .to_arrow_table()
        )


def make_encoded_block(vectors: np.ndarray) -> EncodedBlock:
    encoder = VectorEncoder(random_rotation(vectors.shape[1], 0), np.int64)
    vector_array = pa.array(vectors.tolist())
    codes = encoder.codes(vector_array)
    ids = np.arange(len(vectors))
    columns = {"vec_id": ids, "label": ids, "point": vector_array}
    return EncodedBlock(
        encoder,
        pa.table(
            columns | {field.name: codes.field(field.name) for field in codes.type}
        ),
    )


def test_mining_matches_reference_sql(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    expected = run_reference_sql(embeddings_df.toArrow())
    assert len(expected) > 100
    assert_same_rows(queries.find_hard_negatives(embeddings_df), expected)


@pytest.mark.parametrize("size", [1.0, 3000.0], ids=["narrow scores", "wide scores"])
def test_multiple_blocks_with_clusters_duplicate_vectors_and_skewed_labels(
    frame, monkeypatch, size
):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 6 * 500)
    rng = np.random.default_rng(3)
    cluster_ids = rng.integers(0, 12, 1500)
    matrix = (
        rng.normal(size=(12, 6))[cluster_ids] + rng.normal(0, 0.3, (1500, 6))
    ) * size
    matrix[::3] = matrix[1]
    rows = [
        (50 * (n - 9), vector, max(int(cluster_ids[n]), 4))
        for n, vector in enumerate(matrix.tolist())
    ]
    embeddings_df = frame(SCHEMAS["embeddings"], rows)
    assert_same_rows(
        queries.find_hard_negatives(embeddings_df),
        run_reference_sql(embeddings_df.toArrow()),
    )


@settings(deadline=None, max_examples=80)
@given(
    st.integers(0, 999),
    st.sampled_from([1, 2, 7, 64, 130]),
    st.sampled_from([1, 2, 256, 10**8]),
)
def test_exact_scores_are_within_error_bounds(seed, dim, max_abs_value):
    vectors = np.random.default_rng(seed).integers(
        -max_abs_value, max_abs_value, (60, dim)
    )
    estimates, error_bounds = make_encoded_block(vectors).intervals(
        vectors[0], np.arange(60)
    )
    assert (np.abs(vectors @ vectors[0] - estimates) <= error_bounds).all()


def test_error_bounds_prune_most_candidates_when_norms_vary():
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(4000, 16)) * rng.lognormal(3, 1, (4000, 1))).astype(
        np.int64
    )
    scores = vectors @ vectors[0]
    candidates = make_encoded_block(vectors).survivors(
        vectors[0], np.arange(4000), [(0, int(scores.max()))], 10
    )
    assert set(np.argsort(-scores)[:10]) <= set(candidates) and len(candidates) < 800


def test_handles_invalid_rows_ties_boundaries_and_column_name_collisions(frame):
    same_label_rows = [
        (0, [1.0, 0.0], 1),
        (1, [10.0], 1),
        (1, [10.0], 1),
        (2, [0.0, 0.0], 1),
        (3, [-5.0, 0.0], 1),
    ]
    other_label_rows = [
        (10 + n, [x, 1.0], 2)
        for n, x in enumerate([10.0, 9.9, 9.0, 3.0, 2.9, 0.5, -2.0])
    ]
    invalid_rows = [
        (20 + n, vector, 2)
        for n, vector in enumerate(
            [None, [5.0, None], [5.0, math.nan], [5.0, math.inf]]
        )
    ]
    rows = [
        *same_label_rows,
        *other_label_rows,
        *invalid_rows,
        (None, [5.0], 2),
        (30, [5.0], None),
    ]
    embeddings_df = frame(
        f"{SCHEMAS['embeddings']}, point int, is_anchor int, rank int",
        [(*row, 1, 2, 3) for row in rows],
    )
    expected = [
        (0, 1, 1, 11, 10, 9),
        (0, 1, 2, 12, 10, 9),
        (0, 1, 3, 13, 10, 3),
        (0, 2, 1, 15, 0, 0),
    ]
    assert_same_rows(
        mine_hard_negatives(embeddings_df, col("vec_id").isin(0, 21, 30), scale=1),
        expected,
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [], 1)], [(0, [1.0], 1), (1, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 2)]],
)
def test_returns_empty_when_no_triplets_exist(frame, rows):
    assert (
        queries.find_hard_negatives(frame(SCHEMAS["embeddings"], rows)).collect() == []
    )
