"""Evaluate a stored forest as a column expression, interchangeable with a formula."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, Row
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    from_json,
    get,
    lit,
    transform,
    when,
)

from wattloom.functions.projection import let

_NODE_TYPE = "struct<input_pos int, threshold double, left_node int, right_node int, leaf_value double>"


@dataclass(frozen=True)
class Forest:
    """A stored model's ``trees`` and optional scaler parameters (``centers`` and ``spreads``).

    The trees are embedded in the query plan as a single literal, so the expression tree doesn't grow with the
    number of trees.
    """

    trees: list[list[Row]]
    centers: list[float] | None = None
    spreads: list[float] | None = None

    def over(self, array_column: str) -> Column:
        """Return the prediction (mean leaf value across trees) for the inputs in an array column."""
        trees_json = json.dumps(
            [[node.asDict() for node in tree] for tree in self.trees]
        )
        trees = from_json(lit(trees_json), f"array<array<{_NODE_TYPE}>>")
        depth = max(map(_tree_depth, self.trees))

        def sum_leaf_values(scaled_inputs: Column) -> Column:
            return aggregate(
                trees,
                lit(0.0),
                lambda acc, tree: acc + _leaf_value(tree, scaled_inputs, depth),
            )

        return let(self._scaled(col(array_column)), sum_leaf_values) / len(self.trees)

    def _scaled(self, values: Column) -> Column:
        if self.centers is None:
            return values
        centers = lit(self.centers)
        spreads = lit(self.spreads)
        return transform(
            values, lambda value, i: (value - get(centers, i)) / get(spreads, i)
        )


def _leaf_value(tree: Column, scaled_inputs: Column, depth: int) -> Column:
    def descend(node: Column, _: Column) -> Column:
        goes_left = get(scaled_inputs, node["input_pos"]) <= node["threshold"]
        child = get(
            tree, when(goes_left, node["left_node"]).otherwise(node["right_node"])
        )
        return when(node["input_pos"].isNull(), node).otherwise(child)

    return aggregate(array_repeat(lit(0), depth), tree[0], descend)["leaf_value"]


def _tree_depth(tree: list[Row], number: int = 0) -> int:
    node = tree[number]
    return (
        0
        if node.input_pos is None
        else 1
        + max(_tree_depth(tree, node.left_node), _tree_depth(tree, node.right_node))
    )
