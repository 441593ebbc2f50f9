"""Regression forests stored as flat node arrays, with prediction vectorized across rows and forests."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.kernels.lists import (
    ArrowColumn,
    list_lengths,
    list_matrix,
    offsets,
    parent_indices,
    to_numpy,
)

# Process rows in chunks of about this many array elements to bound memory and improve CPU cache locality.
CHUNK_CELLS = 1 << 15


@dataclass(frozen=True)
class Forests:
    """The tree nodes of multiple forests, indexed globally. Both child pointers of a leaf point to the leaf itself."""

    tree_counts: np.ndarray
    roots: np.ndarray
    input_pos: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_value: np.ndarray
    samples: np.ndarray

    @classmethod
    def from_stored(cls, forests: ArrowColumn) -> Forests:
        """Load a ``trees`` column, where each tree is a list of nodes indexed from 0."""
        trees = pc.list_flatten(forests)
        nodes = pc.list_flatten(trees)
        sizes = list_lengths(trees)
        fields = {
            field.name: to_numpy(values)
            for field, values in zip(nodes.type, nodes.flatten())
        }
        roots = offsets(sizes)[:-1]
        is_leaf = np.isnan(fields["input_pos"])
        node_idx = np.arange(len(nodes))
        root_idx = np.repeat(roots, sizes)
        return cls(
            tree_counts=list_lengths(forests),
            roots=roots,
            input_pos=np.where(is_leaf, 0, fields["input_pos"]).astype(np.intp),
            threshold=fields["threshold"],
            left=np.where(is_leaf, node_idx, root_idx + fields["left_node"]).astype(
                np.intp
            ),
            right=np.where(is_leaf, node_idx, root_idx + fields["right_node"]).astype(
                np.intp
            ),
            leaf_value=fields["leaf_value"],
            samples=fields["samples"],
        )

    def predict(self, forest_indices: np.ndarray, scaled: np.ndarray) -> np.ndarray:
        """Predict each input row as the mean leaf value across the trees of its assigned forest."""
        predictions = np.empty(len(scaled))
        first_tree = offsets(self.tree_counts)[forest_indices]
        tree_counts = self.tree_counts[forest_indices]
        for chunk in chunk_slices(tree_counts):
            row = parent_indices(tree_counts[chunk])
            starts = offsets(tree_counts[chunk])[:-1]
            node = self.roots[(first_tree[chunk] - starts)[row] + np.arange(len(row))]
            flat_inputs = scaled[chunk].ravel()
            row_offsets = row * scaled.shape[1]
            while ((left := self.left[node]) != node).any():
                goes_left = (
                    flat_inputs[row_offsets + self.input_pos[node]]
                    <= self.threshold[node]
                )
                node = np.where(goes_left, left, self.right[node])
            leaves = self.leaf_value[node]
            mean = np.bincount(row, leaves) / tree_counts[chunk]
            # Clip so that rounding error can't move the mean of identical leaves away from their value.
            predictions[chunk] = mean.clip(
                np.minimum.reduceat(leaves, starts), np.maximum.reduceat(leaves, starts)
            )
        return predictions


@dataclass(frozen=True)
class Scalers:
    """Scaling parameters with one row per model. Models without a scaler use the identity transform."""

    centers: np.ndarray
    spreads: np.ndarray

    @classmethod
    def from_stored(cls, models: pa.Table, width: int) -> Scalers:
        """Load the ``centers`` and ``spreads`` columns, padded for input matrices of the given width."""
        return cls(
            list_matrix(models["centers"], 0.0, width),
            list_matrix(models["spreads"], 1.0, width),
        )

    def scale(self, model_indices: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Center and scale each input row with its model's scaler."""
        return (inputs - self.centers[model_indices]) / self.spreads[model_indices]


def find_models(
    models: pa.Table, registry_ids: ArrowColumn, model_ids: ArrowColumn
) -> np.ndarray:
    """Return the row index in ``models`` for each (registry id, model id) pair, or -1 if there is no match."""

    def build_keys(registry_id: ArrowColumn, model_id: ArrowColumn) -> ArrowColumn:
        return pc.binary_join_element_wise(
            registry_id.cast(pa.string()), model_id.cast(pa.string()), "/"
        )

    model_keys = build_keys(models["registry_id"], models["model_id"]).combine_chunks()
    return to_numpy(
        pc.index_in(build_keys(registry_ids, model_ids), model_keys).fill_null(-1)
    ).astype(np.intp)


def chunk_slices(row_sizes: np.ndarray) -> list[slice]:
    """Split rows into consecutive slices of about ``CHUNK_CELLS`` elements each."""
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_CELLS, prepend=-1))
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(row_sizes)])
    ]
