"""Traversals of a small dependency graph stored in one row as an adjacency map (node -> dependencies).

Nodes missing from the map have no dependencies. The iteration count is bounded by the number of nodes, so
traversals need no fixed depth limit and terminate on cyclic graphs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    concat,
    element_at,
    flatten,
    lit,
    map_keys,
    sequence,
    size,
    struct,
    transform,
    when,
)


def bfs_layers(start_nodes: Column, edges: Column) -> Column:
    """Return breadth-first layers, where element ``d`` lists the nodes at distance ``d`` from ``start_nodes``."""

    def expand_frontier(layers: Column, _: Column) -> Column:
        frontier = element_at(layers, -1)
        unvisited = array_except(_successors(frontier, edges), flatten(layers))
        return when(size(frontier) == 0, layers).otherwise(
            concat(layers, array(unvisited))
        )

    return aggregate(
        map_keys(edges),
        array(array_distinct(start_nodes)).cast("array<array<string>>"),
        expand_frontier,
    )


def longest_path_length(start_nodes: Column, edges: Column) -> Column:
    """Return the node count of the longest path from any of ``start_nodes``, or null if a cycle is reachable."""

    def make_state(frontier: Column, length: Column) -> Column:
        return struct(frontier.alias("frontier"), length.alias("length"))

    def expand_frontier(state: Column, _: Column) -> Column:
        next_state = make_state(
            array_distinct(_successors(state["frontier"], edges)), state["length"] + 1
        )
        return when(size(state["frontier"]) == 0, state).otherwise(next_state)

    return aggregate(
        sequence(lit(0), size(edges)),
        make_state(start_nodes, lit(0)).cast(
            "struct<frontier array<string>, length int>"
        ),
        expand_frontier,
        lambda state: when(size(state["frontier"]) == 0, state["length"]),
    )


def _successors(nodes: Column, edges: Column) -> Column:
    return flatten(transform(nodes, lambda node: coalesce(edges[node], array())))
