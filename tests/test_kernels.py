"""Tests that compare the vectorized kernels with row-by-row reference implementations."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import predict_forest, exact_shapley_values
from tests.odd_tables import NODE_TYPE, random_tree
from wattloom.kernels.documents import with_metrics
from wattloom.kernels.forests import Forests
from wattloom.kernels.shapley import LeafPaths, extract_leaf_paths, shapley_values


def random_forest(seed: int, input_count: int, depth: int) -> list:
    rng = random.Random(seed)
    return [random_tree(rng, input_count, depth) for _ in range(2 + seed % 3)]


def load(*forests: list) -> Forests:
    return Forests.from_stored(pa.array(forests, pa.list_(pa.list_(NODE_TYPE))))


def random_rows(row_count: int, input_count: int) -> np.ndarray:
    """Generate random feature rows, rounded so that some values fall exactly on a split threshold."""
    return (
        np.random.default_rng(0).uniform(-0.2, 1.2, (row_count, input_count)).round(1)
    )


def test_predict_uses_assigned_forest_regardless_of_batch_size():
    raw_forests = [random_forest(depth, 3, depth) for depth in (0, 1, 5, 8)]
    forests = load(*raw_forests)
    rows = random_rows(20_000, 3)
    forest_indices = np.arange(20_000) % 4
    predictions = forests.predict(forest_indices, rows)
    assert predictions == pytest.approx(
        [predict_forest(raw_forests[n % 4], row) for n, row in enumerate(rows.tolist())]
    )
    assert predictions[-8:].tolist() == [
        forests.predict(forest_indices[[n]], rows[[n]])[0] for n in range(-8, 0)
    ]


@pytest.mark.parametrize("row_count", [2, 70])
@pytest.mark.parametrize(
    ("input_count", "depth"), [(1, 3), (2, 0), (3, 5), (7, 5), (6, 7)]
)
def test_shapley_values_match_exact_subset_enumeration(input_count, depth, row_count):
    trees = random_forest(input_count, input_count, depth)
    _, paths, _ = extract_leaf_paths(
        load(random_forest(0, 9, 6), trees, random_forest(1, 2, 2))
    )
    rows = random_rows(row_count, input_count)
    background = [0.45] * input_count
    base_value, path_dependent_shap = shapley_values(paths, rows)
    background_value, interventional_shap = shapley_values(
        paths, rows, np.array(background)
    )

    assert base_value + path_dependent_shap.sum(axis=1) == pytest.approx(
        [predict_forest(trees, row) for row in rows.tolist()]
    )
    assert background_value == pytest.approx(predict_forest(trees, background))
    for index, row in enumerate(rows[:5].tolist()):

        def predict_with_background(coalition, row=row):
            return predict_forest(
                trees,
                [row[pos] if pos in coalition else 0.45 for pos in range(input_count)],
            )

        expected = exact_shapley_values(
            input_count,
            lambda coalition, row=row: predict_forest(trees, row, coalition),
        )
        assert path_dependent_shap[index] == pytest.approx(expected, abs=1e-9)
        assert interventional_shap[index] == pytest.approx(
            exact_shapley_values(input_count, predict_with_background), abs=1e-9
        )


@pytest.mark.parametrize("background", [None, np.full(3, 0.45)])
def test_paths_shared_across_trees_are_evaluated_once_per_row(monkeypatch, background):
    def reweight_tree(tree: list, tree_index: int) -> list:
        nodes = [dict(node) for node in tree]

        def update_subtree(node: dict, node_index: int) -> int:
            if node["input_pos"] is None:
                node.update(
                    samples=1 + tree_index * node_index % 7,
                    leaf_value=node["leaf_value"] * tree_index,
                )
            else:
                node["samples"] = sum(
                    update_subtree(nodes[node[side]], node[side])
                    for side in ("left_node", "right_node")
                )
            return node["samples"]

        update_subtree(nodes[0], 0)
        return nodes

    base_trees = random_forest(2, 3, 5)
    rows = random_rows(70, 3)
    trees = [reweight_tree(base_trees[i % len(base_trees)], i) for i in range(100)]
    paths, shared_paths, *per_tree_paths = extract_leaf_paths(
        load(trees, base_trees, *([tree] for tree in trees))
    )
    tree_base_values, tree_contributions = zip(
        *(shapley_values(tree_paths, rows, background) for tree_paths in per_tree_paths)
    )

    path_counts = []
    original_method = LeafPaths.followed_by
    monkeypatch.setattr(
        LeafPaths,
        "followed_by",
        lambda self, values: path_counts.append(len(self.value))
        or original_method(self, values),
    )
    base_value, contributions = shapley_values(paths, rows, background)
    assert path_counts[-1] <= len(shared_paths.value)
    assert base_value == pytest.approx(
        np.mean(tree_base_values)
    ) and contributions == pytest.approx(np.mean(tree_contributions, axis=0), abs=1e-9)
    assert (
        shapley_values(paths, rows[:2], background)[1].tolist()
        == contributions[:2].tolist()
    )


def test_with_metrics_updates_only_last_matching_model_node():
    model = {
        "type": "MLModel",
        "id": "m",
        "metrics": {"value": {"mae": 9, "by": "Zoë"}, "type": "Property"},
    }
    document = {
        "@graph": [model, model, {"id": "m", "type": "Note"}],
        "@context": ["x"],
    }
    patched = with_metrics(json.dumps(document), '{"m": {"mae": 0.5}}')
    document["@graph"][1] = model | {
        "metrics": {"value": {"mae": 0.5, "by": "Zoë"}, "type": "Property"}
    }
    assert patched == json.dumps(document)
