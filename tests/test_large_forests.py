"""Histogram-based forests: splits match brute force on any cluster, and models can be saved and served."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.brute_force import predict_forest
from wattloom.kernels.histograms import (
    NUM_BINS,
    BLOCK_ROWS,
    BinnedForest,
    compute_bin_edges,
    bootstrap_counts,
    build_histograms,
)
from wattloom.sources.registries import parse_registries


def make_sinusoidal_days(spark, num_rows: int):
    key_exprs = (
        "id div 100 AS site_id",
        "date_from_unix_date(int(id % 100)) AS obs_date",
    )
    value_exprs = (
        "sin(id) AS a",
        "id % 3 AS b",
        "cos(7 * id) AS c",
        "sin(id) * (id % 3) + sin(5 * id) / 9 AS y",
    )
    return spark.range(num_rows).selectExpr(*key_exprs, *value_exprs)


def test_histograms_count_rows_from_all_blocks():
    bins = np.repeat([[0, 1, 2]], BLOCK_ROWS, axis=1).astype(np.uint8)
    sums = build_histograms(
        BinnedForest.empty(compute_bin_edges(bins), 2, 1),
        0,
        bins,
        np.full(bins.size, 2.0),
        [42],
    )
    assert (
        sums.shape == (2, 2, 1, 1, NUM_BINS)
        and (sums[:, 1] == 2 * sums[:, 0]).all()
        and (sums[0] != sums[1]).any()
    )
    assert sums[:, 0, 0, 0, :3] == pytest.approx(BLOCK_ROWS, rel=0.03)


@pytest.mark.parametrize("bin_count", [3, NUM_BINS])
def test_histograms_match_bincount_with_and_without_duplicate_rows(bin_count):
    rng = np.random.default_rng(0)
    block_sizes = {0: BLOCK_ROWS, BLOCK_ROWS: 1_001}
    targets = rng.random(sum(block_sizes.values()))
    bins = rng.integers(bin_count, size=(5, len(targets)), dtype=np.uint8)
    forest = BinnedForest.empty(compute_bin_edges(bins), 2, 2)
    forest.split_input[:, 0], forest.split_bin[:, 0] = [0, 1], 1
    for tree, sums in enumerate(build_histograms(forest, 1, bins, targets, [42])):
        counts = np.concatenate(
            [
                bootstrap_counts([42, start, tree], size)
                for start, size in block_sizes.items()
            ]
        )
        for weights, actual in zip((counts, counts * targets), sums):
            sides = weights * (bins[tree] <= 1), weights * (bins[tree] > 1)
            assert actual == pytest.approx(
                np.array(
                    [
                        [np.bincount(feature, side, NUM_BINS) for feature in bins]
                        for side in sides
                    ]
                )
            )


@pytest.mark.parametrize("depth", [0, 1, 5, 7])
def test_predict_finds_leaves_without_tree_traversal(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    inputs = rng.normal(size=(3, 500)).round(1)
    forest = BinnedForest.empty(compute_bin_edges(inputs), 100, depth)
    forest.mean[:], forest.samples[:, 0] = rng.normal(size=forest.mean.shape), 1
    for node in range(2**depth - 1):
        trees = np.flatnonzero((forest.samples[:, node] > 0) & (rng.random(100) < 0.9))
        forest.split_input[trees, node], forest.split_bin[trees, node] = rng.integers(
            [3, 20], size=(len(trees), 2)
        ).T
        forest.samples[trees, 2 * node + 1 : 2 * node + 3] = 1
    monkeypatch.delattr(BinnedForest, "nodes_at")
    stored_trees = forest.stored().to_pylist()
    assert forest.predict(inputs) == pytest.approx(
        [predict_forest(stored_trees, row) for row in inputs.T.tolist()]
    )
