"""Exact Shapley values for a forest, computed per leaf at a cost independent of the number of inputs.

A leaf's contribution to a coalition's value is the leaf value times one factor per input on its path: an
indicator of whether the row follows the path if the input is in the coalition, and an ``absent`` weight
otherwise. The Shapley value of such a product is the integral of a polynomial along the diagonal (Owen,
"Multilinear extensions of games", 1972), which Gauss-Legendre quadrature evaluates exactly. Shapley values are
additive, so a forest's values are the sum over its leaves.

The absent weight is either the fraction of training samples that took the path (Lundberg et al., "Consistent
individualized feature attribution for tree ensembles", 2018) or an indicator of whether a background row follows it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattloom.kernels.forests import CHUNK_CELLS, Forests, Scalers, find_models
from wattloom.kernels.lists import list_lengths, list_matrix, offsets, to_lists

ATTRIBUTION_FIELDS = "base_value double, contributions array<double>"

# Three-point quadrature is exact for paths with up to six inputs, which covers typical tree depths.
_GAUSS_LEGENDRE_3 = np.polynomial.legendre.leggauss(3)
# Below this leaf count, deduplicating paths costs more than it saves.
_MIN_LEAVES_TO_MERGE = 256


@dataclass(frozen=True)
class LeafPaths:
    """One forest's leaves, with a slot per input on each path. Padding slots match any value and have no effect."""

    value: np.ndarray
    input_pos: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    sample_share: np.ndarray

    def followed_by(self, scaled: np.ndarray) -> np.ndarray:
        """Return a mask, by row, slot and leaf, of whether the row's value falls within the path's interval."""
        values = scaled.take(self.input_pos, axis=-1)
        return (values > self.above) & (values <= self.up_to)

    def take(self, leaf_indices: np.ndarray) -> LeafPaths:
        """Select the paths of the given leaves, in the given order."""
        return LeafPaths(
            *(field.take(leaf_indices, axis=-1) for field in vars(self).values())
        )

    def grouped(self) -> tuple[LeafPaths, np.ndarray]:
        """Group leaves with identical paths, returning the reordered paths and each group's start index."""
        if len(self.value) < _MIN_LEAVES_TO_MERGE or not len(self.input_pos):
            return self, np.arange(len(self.value))
        sort_keys = np.concatenate([self.input_pos, self.above, self.up_to])
        order = np.lexsort(sort_keys)
        is_new_group = (sort_keys[:, order[1:]] != sort_keys[:, order[:-1]]).any(axis=0)
        return self.take(order), np.flatnonzero(np.r_[True, is_new_group])


def extract_leaf_paths(forests: Forests) -> list[LeafPaths]:
    """Traverse all trees breadth-first, tracking each input's interval and sample fraction along every path."""
    node = forests.roots
    padding_slot = np.array([-1, -np.inf, np.inf, 1.0])
    slots = np.empty((len(node), 0, len(padding_slot)))
    while (is_split := forests.left[node] != node).any():
        slots = np.concatenate(
            [slots, np.tile(padding_slot, (len(node), 1, 1))], axis=1
        )
        parent, left, right = node[is_split], slots[is_split], slots[is_split]
        split_input = forests.input_pos[parent]
        threshold = forests.threshold[parent]
        slot_idx = np.arange(len(parent)), (
            (left[..., 0] == split_input[:, None]) | (left[..., 0] < 0)
        ).argmax(axis=1)
        _, lower, upper, share = left[slot_idx].T
        left_share, right_share = (
            share * forests.samples[child[parent]] / forests.samples[parent]
            for child in (forests.left, forests.right)
        )
        left[slot_idx] = np.column_stack(
            [split_input, lower, np.minimum(upper, threshold), left_share]
        )
        right[slot_idx] = np.column_stack(
            [split_input, np.maximum(lower, threshold), upper, right_share]
        )
        node = np.concatenate(
            [node[~is_split], forests.left[parent], forests.right[parent]]
        )
        slots = np.concatenate([slots[~is_split], left, right])

    order = np.argsort(node)
    forest_starts = np.searchsorted(
        node[order], forests.roots[offsets(forests.tree_counts)[1:-1]]
    )
    paths = []
    for tree_count, leaves in zip(forests.tree_counts, np.split(order, forest_starts)):
        forest_slots = slots[leaves].T
        input_pos, *fields = np.ascontiguousarray(
            forest_slots[:, (forest_slots[0] >= 0).any(axis=1)]
        )
        paths.append(
            LeafPaths(
                forests.leaf_value[node[leaves]] / tree_count,
                input_pos.clip(0).astype(int),
                *fields,
            )
        )
    return paths


def shapley_values(
    paths: LeafPaths, scaled: np.ndarray, background: np.ndarray | None = None
) -> tuple[float, np.ndarray]:
    """Return the base value (the value of the empty coalition) and each input's contribution for every row.

    Trees trained on many rows share most of their paths, so each distinct path is evaluated only once per row.
    """
    paths, starts = paths.grouped()
    distinct = paths.take(starts)
    absent = (
        paths.sample_share
        if background is None
        else paths.followed_by(background) * 1.0
    )
    depth = len(absent)
    slot_count = distinct.input_pos.size
    width = scaled.shape[1]

    def compute_path_contributions(present: np.ndarray) -> np.ndarray:
        if slot_count == absent.size:
            return _slot_contributions(present, absent, paths.value)
        if present.shape[-1] > 1:
            present = present.repeat(np.diff(starts, append=len(paths.value)), axis=-1)
        return np.add.reduceat(
            _slot_contributions(present, absent, paths.value), starts, axis=-1
        )

    # When rows outnumber the possible match patterns of a path, it is cheaper to precompute every pattern.
    lookup = None
    if len(scaled) > 2**depth:
        bits = (1 << np.arange(depth))[:, None].astype(np.min_scalar_type(2**depth))
        lookup = compute_path_contributions(
            (np.arange(2**depth)[:, None, None] & bits) > 0
        )
        slot_offsets = np.arange(slot_count).reshape(distinct.input_pos.shape)

    contributions = np.empty(scaled.shape)
    step = min(
        len(scaled),
        max(1, CHUNK_CELLS // max(1, absent.size if lookup is None else slot_count)),
    )
    output_idx = (np.arange(step)[:, None] * width + distinct.input_pos.ravel()).ravel()
    for start in range(0, len(scaled), step):
        present = distinct.followed_by(scaled[start : start + step])
        if lookup is None:
            slot_values = compute_path_contributions(present)
        else:
            pattern = (
                (present * bits)
                .sum(axis=1, keepdims=True, dtype=bits.dtype)
                .astype(np.intp)
            )
            slot_values = lookup.take(pattern * slot_count + slot_offsets)
        totals = np.bincount(
            output_idx[: slot_values.size], slot_values.ravel(), len(present) * width
        )
        contributions[start : start + step] = totals.reshape(-1, width)
    return float((paths.value * absent.prod(axis=0)).sum()), contributions


def compute_bucket_attributions(
    runs: pa.Table, models: pa.Table, model_columns: list[str]
) -> pa.Table:
    """Append the attribution fields and the matching model's ``model_columns`` to each run.

    If ``model_columns`` includes ``background``, absent inputs take their values from that background row.
    """
    model_indices = find_models(models, runs["registry_id"], runs["model_id"])
    width = list_lengths(models["input_names"]).max(initial=0)
    scalers = Scalers.from_stored(models, width)
    scaled = scalers.scale(model_indices, list_matrix(runs["input_values"], 0.0, width))
    backgrounds = [None] * len(models)
    if "background" in model_columns:
        backgrounds = scalers.scale(
            np.arange(len(models)), list_matrix(models["background"], 0.0, width)
        )

    base_values = np.empty(len(runs))
    contributions = np.empty(scaled.shape)
    used_models = np.unique(model_indices)
    for model, paths in zip(
        used_models,
        extract_leaf_paths(Forests.from_stored(models["trees"].take(used_models))),
    ):
        run_mask = model_indices == model
        base_values[run_mask], contributions[run_mask] = shapley_values(
            paths, scaled[run_mask], backgrounds[model]
        )

    added = {name: models[name].take(model_indices) for name in model_columns}
    added |= {
        "base_value": base_values,
        "contributions": to_lists(contributions, list_lengths(runs["input_values"])),
    }
    return pa.table({name: runs[name] for name in runs.column_names} | added)


def _slot_contributions(
    present: np.ndarray, absent: np.ndarray, leaf_value: np.ndarray
) -> np.ndarray:
    point_count = (len(absent) + 1) // 2
    delta = present - absent
    integral = 0.0
    for point, weight in zip(
        *(
            _GAUSS_LEGENDRE_3
            if point_count <= 3
            else np.polynomial.legendre.leggauss(point_count)
        )
    ):
        factor = absent + delta * ((point + 1) / 2)
        # A factor is 0 only when its delta is also 0, so the substitute divisor doesn't affect the result.
        integral = integral + weight / 2 * factor.prod(
            axis=-2, keepdims=True
        ) / np.where(factor > 0, factor, 1)
    return leaf_value * delta * integral
