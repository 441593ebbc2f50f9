from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, to_records, read_records
from wattloom.llm import neighbours, queries
from wattloom.llm.arrays import rows_to_bytes
from wattloom.llm.code_scan import CodeScanner
from wattloom.llm.gap_lists import decode_gaps, encode_gaps
from wattloom.llm.neighbours import build_index, search
from wattloom.llm.sign_codes import pack_bits

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    results: list[dict], vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Assert that ranks and scores are exact, then return recall@k against brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    ids_by_query = defaultdict(list)
    for row in sorted(results, key=lambda row: (-row["score"], row["vec_id"])):
        assert row["score"] == pytest.approx(
            np.dot(vectors[row["query_id"]], vectors[row["vec_id"]]), abs=1e-12
        )
        ids_by_query[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(ids_by_query[row["query_id"]])
    assert {
        query_id: len(neighbour_ids) for query_id, neighbour_ids in ids_by_query.items()
    } == dict.fromkeys(query_ids, k)
    hits = 0
    for query_id in query_ids:
        scores = np.where(
            ids == query_id, -np.inf, (matrix * vectors[query_id]).sum(axis=1)
        )
        hits += len(
            set(ids[np.lexsort((ids, -scores))[:k]]) & set(ids_by_query[query_id])
        )
    return hits / (k * len(query_ids))


def test_query_recall_against_brute_force(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_records(sample_dir, "embeddings")
    }
    results = to_records(queries.nearest_neighbours(spark, sample_dir))
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
        >= 0.97
    )


def test_recall_across_blocks_with_varying_norms_and_duplicate_vectors(
    frame, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 37 * 150)
    monkeypatch.setattr(neighbours, "BLOCK_WORDS", 700)
    rng = np.random.default_rng(9)
    matrix = (rng.normal(size=(3000, 37)) + 0.5) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = frame(VECTORS_SCHEMA, list(vectors.items()))
    results = to_records(
        search(build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), 10)
    )
    assert recall(results, vectors, list(range(0, 3000, 20)), 10) >= 0.97


def test_estimates_are_unbiased_with_calibrated_errors(frame):
    rng = np.random.default_rng(10)
    matrix = rng.normal(size=(2000, 128))
    query = rng.normal(size=128)
    index = build_index(frame(VECTORS_SCHEMA, list(enumerate(matrix.tolist()))))
    rows = sorted(to_records(index.rows), key=lambda row: row["vec_id"])
    signs = (
        np.array([np.unpackbits(np.frombuffer(row["bits"], np.uint8)) for row in rows])
        * 2.0
        - 1
    )
    scales, errors = np.array([(row["scale"], row["error"]) for row in rows]).T
    estimates = (
        scales * (signs @ (query @ index.quantiser.rotation))
        + query @ index.quantiser.centre
    )
    z_scores = (estimates - matrix @ query) / (errors * np.linalg.norm(query))
    assert abs(z_scores.mean()) < 0.1 and 0.9 < z_scores.std() < 1.1


def test_handles_invalid_vectors_ties_and_duplicates(frame):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (-2, [2.0, 5.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = frame(
        f"{VECTORS_SCHEMA}, score int, bits int", [(*row, 0, 0) for row in rows]
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_same_rows(result_df, [(0, 1, -2, 2.0), (0, 2, 1, 2.0), (0, 3, 3, -1.0)])


def test_search_handles_mismatched_query_dimensions(frame):
    vectors_df = frame(
        VECTORS_SCHEMA,
        [
            (0, [1.0, 1.0]),
            (1, [2.0, 0.0]),
            (2, [0.0, 3.0]),
            (20, [1.0, 0.0, 5.0]),
            (40, [4.0]),
        ],
    )
    queries_df = vectors_df.filter("vec_id >= 20").union(
        frame(VECTORS_SCHEMA, [(60, [0.0, 0.0, 1.0, 9.0])])
    )
    expected = [
        (20, 1, 40, 4.0),
        (20, 2, 1, 2.0),
        (40, 1, 1, 8.0),
        (40, 2, 0, 4.0),
        (60, 1, 20, 5.0),
        (60, 2, 0, 0.0),
    ]
    assert_same_rows(search(build_index(vectors_df), queries_df, 2), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_when_no_neighbours_exist(frame, rows):
    vectors_df = frame(VECTORS_SCHEMA, rows)
    assert search(build_index(vectors_df), vectors_df, 5).collect() == []


@pytest.mark.parametrize("width", [1, 37, 64, 512, 1000])
def test_code_scanner_matches_dot_products_of_unpacked_signs(width):
    rng = np.random.default_rng(12)
    signs = rng.choice([-1.0, 1.0], (2100, width))
    query_vectors = rng.normal(size=(70, width)) * 1e30
    query_vectors[0], query_vectors[1] = signs[0], 0
    scanner = CodeScanner(pa.chunked_array([rows_to_bytes(pack_bits(signs > 0))]))
    actual = np.array(
        [products * scanner.step for products in scanner.products(query_vectors)]
    )
    errors = actual - np.array(
        [signs @ query / (np.linalg.norm(query) or 1) for query in query_vectors]
    )
    assert (
        np.abs(errors).max() <= scanner.rounding < 0.05
        and errors.std() < scanner.rounding / 3
    )


@pytest.mark.parametrize("size", [1.0, 2.0**120, 2.0**-100])
def test_ranking_is_exact_for_scores_indistinguishable_in_float32(frame, size):
    rows = [(n, [size, size * (n % 7) * 2.0**-30, -size]) for n in range(1, 400)]
    index = build_index(frame("vec_id long, embedding array<float>", rows))
    result_df = search(index, frame(VECTORS_SCHEMA, [(0, [1e9, 1e9, 1e9])]), 3)
    assert_same_rows(result_df.select("rank", "vec_id"), [(1, 6), (2, 13), (3, 20)])


@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 254, 255, 256, 257, 510, 511, 70_000])),
        min_size=1,
    )
)
def test_gap_encoding_round_trips(delta_lists):
    posting_lists = [np.cumsum(deltas, dtype=np.int32) - 1 for deltas in delta_lists]
    encoded_lists = encode_gaps(
        np.concatenate(posting_lists), np.cumsum([0, *map(len, posting_lists)])
    )
    assert [decode_gaps(gaps).tolist() for gaps in encoded_lists] == [
        positions.tolist() for positions in posting_lists
    ]


def test_dense_list_encodes_to_one_byte_per_entry():
    (gaps,) = encode_gaps(np.arange(0, 14_000, 14), np.array([0, 1000]))
    assert len(gaps) == 1000


def test_float32_embeddings_keep_their_type_and_are_scored_in_float64(frame):
    matrix = np.random.default_rng(11).normal(size=(200, 9)).astype(np.float32)
    double_df = frame(VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    float_df = double_df.withColumn(
        "embedding", double_df["embedding"].cast("array<float>")
    )
    index = build_index(float_df)
    expected = search(build_index(double_df), double_df, 3).toArrow()
    assert dict(index.rows.dtypes)["embedding"] == "array<float>"
    for queries_df in float_df, double_df:
        assert_same_rows(search(index, queries_df, 3), expected)


def test_build_index_shuffles_vectors_once(frame, monkeypatch, capsys):
    monkeypatch.setattr(neighbours, "checkpoint", lambda df: df)
    build_index(frame(VECTORS_SCHEMA, [(0, [1.0]), (1, [2.0])])).rows.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
