"""A cover tree for assigning a block of integer points to their nearest centres (Lang and Schubert, 2023).

The tree is built and traversed breadth-first, vectorized over all nodes of a level.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TREE_TYPE = (
    "struct<order: array<int>, sums: array<long>, start: array<int>, size: array<int>, radius: array<double>,"
    " children: array<int>>"
)

_LEAF_SIZE = 12
_RADIUS_RATIO = 1.3
# Without these limits, nearly equidistant points would make the width or depth linear in the number of points.
_MAX_CHILDREN = 32
_MAX_DEPTH = 40
_ROUNDING_MARGIN = 1 + 1e-9
_MAX_DISTANCE_SENTINEL = np.iinfo(np.int64).max


class AssignedRanges(NamedTuple):
    """Contiguous ranges of points in tree order, each with the nearest centre shared by all its points."""

    start: np.ndarray
    size: np.ndarray
    centre: np.ndarray


@dataclass(frozen=True)
class CoverTree:
    """Cover tree that stores points as prefix ``sums``, in an ``order`` that makes every subtree a contiguous range.

    Nodes are numbered breadth-first. A node holds ``size`` points from offset ``start``, all within ``radius`` of
    the first point, its pivot. Its ``children`` cover it with smaller balls; the first child shares its pivot.
    """

    order: np.ndarray
    sums: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Build a tree from one or more points. Duplicates of a point share one leaf, regardless of their count."""
        order = np.arange(len(points), dtype=np.int32)
        levels = []
        start = np.array([0])
        size = np.array([len(points)])
        while len(start):
            node_ids, positions = _expand_ranges(start, size)
            members = points[order[positions]]
            sq_dists = _squared_norms(members - points[order[start]][node_ids])
            radius = np.sqrt(np.maximum.reduceat(sq_dists, np.cumsum(size) - size))
            should_split = (
                (size > _LEAF_SIZE) & (radius > 0) & (len(levels) < _MAX_DEPTH)
            )[node_ids]
            node_ids = node_ids[should_split]
            positions = positions[should_split]

            pivots = _greedy_cover(
                members[should_split], node_ids, radius / _RADIUS_RATIO
            )
            pivot_order = np.argsort(pivots, kind="stable")
            order[positions] = order[positions[pivot_order]]
            child_starts = np.flatnonzero(np.diff(pivots[pivot_order], prepend=-1))
            levels.append(
                (
                    start,
                    size,
                    radius,
                    np.bincount(node_ids[child_starts], minlength=len(start)),
                )
            )
            start = positions[child_starts]
            size = np.diff(child_starts, append=len(positions))

        start, size, radius, children = map(np.concatenate, zip(*levels))
        sums = np.vstack([np.zeros_like(points[:1]), points[order]]).cumsum(
            axis=0, dtype=np.int64
        )
        return cls(
            order,
            sums,
            start.astype(np.int32),
            size.astype(np.int32),
            radius,
            children.astype(np.int32),
        )

    @classmethod
    def from_arrow(cls, serialized: pa.StructScalar) -> CoverTree:
        """Deserialize a tree produced by :meth:`to_arrow`."""
        fields = {name: values.values.to_numpy() for name, values in serialized.items()}
        return cls(
            **fields | {"sums": fields["sums"].reshape(len(fields["order"]) + 1, -1)}
        )

    def to_arrow(self) -> pa.StructArray:
        """Serialize the tree as a single ``TREE_TYPE`` value."""
        arrays = [
            pa.ListArray.from_arrays([0, values.size], values.ravel())
            for values in vars(self).values()
        ]
        return pa.StructArray.from_arrays(arrays, list(vars(self)))

    def assign(self, centres: np.ndarray) -> AssignedRanges:
        """Assign every point to its nearest centre, breaking ties by lowest index.

        By the triangle inequality, a centre can be pruned for a node if it is more than two radii further from the
        pivot than the nearest centre. A node with one remaining candidate is assigned in bulk. Otherwise, internal
        nodes pass their candidates to their children, and leaves compute exact distances to them for each point.
        """
        first_child = 1 + np.cumsum(self.children) - self.children
        nodes = np.array([0])
        candidates = np.ones((1, len(centres)), bool)
        assignments = []
        while len(nodes):
            start = self.start[nodes]
            size = self.size[nodes]
            radius = self.radius[nodes]
            sq_dists = _squared_distances(self._points(start), centres, candidates)
            max_dist = (np.sqrt(sq_dists.min(axis=1)) + 2 * radius) * _ROUNDING_MARGIN
            candidates &= sq_dists <= (max_dist * max_dist)[:, None]
            is_resolved = (candidates.sum(axis=1) == 1) | (radius == 0)
            assignments.append(
                (
                    start[is_resolved],
                    size[is_resolved],
                    sq_dists[is_resolved].argmin(axis=1),
                )
            )

            leaf_mask = ~is_resolved & (self.children[nodes] == 0)
            leaf_ids, positions = _expand_ranges(start[leaf_mask], size[leaf_mask])
            point_sq_dists = _squared_distances(
                self._points(positions), centres, candidates[leaf_mask][leaf_ids]
            )
            assignments.append(
                (positions, np.ones_like(positions), point_sq_dists.argmin(axis=1))
            )

            parent_ids, nodes = _expand_ranges(
                first_child[nodes[~is_resolved]], self.children[nodes[~is_resolved]]
            )
            candidates = candidates[~is_resolved][parent_ids]
        return AssignedRanges(*map(np.concatenate, zip(*assignments)))

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return the sum of each centre's points, followed by their count. Summing a subtree takes one subtraction."""
        start, size, centre_ids = self.assign(centres)
        totals = np.zeros((len(centres), centres.shape[1] + 1), np.int64)
        np.add.at(
            totals,
            centre_ids,
            np.column_stack([self.sums[start + size] - self.sums[start], size]),
        )
        return totals

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre and the squared distance to it, in input order."""
        start, size, centre_ids = self.assign(centres)
        range_ids, positions = _expand_ranges(start, size)
        input_order = np.argsort(self.order[positions])
        labels = centre_ids[range_ids[input_order]]
        return labels, _squared_norms(
            self._points(positions[input_order]) - centres[labels]
        )

    def _points(self, positions: np.ndarray) -> np.ndarray:
        return self.sums[positions + 1] - self.sums[positions]


def _expand_ranges(
    start: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning the range index and position of each."""
    range_ids = np.repeat(np.arange(len(start)), size)
    return range_ids, (start - np.cumsum(size) + size)[range_ids] + np.arange(
        len(range_ids)
    )


def _greedy_cover(
    points: np.ndarray, node_ids: np.ndarray, node_radii: np.ndarray
) -> np.ndarray:
    """Assign each point to a pivot, greedily choosing each node's first uncovered point as its next pivot.

    Once a node reaches ``_MAX_CHILDREN``, any uncovered points are assigned to the nearest existing pivot.
    """
    pivots = np.zeros(len(points), np.intp)
    min_sq_dists = np.full(len(points), _MAX_DISTANCE_SENTINEL)
    uncovered = np.arange(len(points))
    for _ in range(_MAX_CHILDREN):
        if not len(uncovered):
            break
        is_first = np.diff(node_ids[uncovered], prepend=-1) != 0
        new_pivots = uncovered[is_first][np.cumsum(is_first) - 1]
        sq_dists = _squared_norms(points[uncovered] - points[new_pivots])
        is_closer = sq_dists < min_sq_dists[uncovered]
        pivots[uncovered[is_closer]], min_sq_dists[uncovered[is_closer]] = (
            new_pivots[is_closer],
            sq_dists[is_closer],
        )
        uncovered = uncovered[sq_dists > node_radii[node_ids[uncovered]] ** 2]
    return pivots


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(
    points: np.ndarray, centres: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    sq_dists = np.full(candidates.shape, _MAX_DISTANCE_SENTINEL)
    for index, centre in enumerate(centres):
        rows = np.flatnonzero(candidates[:, index])
        sq_dists[rows, index] = _squared_norms(points[rows] - centre)
    return sq_dists
