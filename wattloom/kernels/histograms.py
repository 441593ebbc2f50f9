"""Histogram-based regression trees: input binning, per-task histogram aggregation, and split finding."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from wattloom.kernels.growing import stored_trees

NUM_BINS = 32
# Process rows in blocks of at most this size for CPU cache locality.
BLOCK_ROWS = 1 << 15

# Relative differences between means below this tolerance are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Maps each 16-bit random number to a row's bootstrap count, using the quantiles of a Poisson(1) distribution.
_BOOTSTRAP_COUNT_TABLE = np.searchsorted(
    np.cumsum(np.exp(-1) / np.r_[1, 1:12].cumprod()), (np.arange(2**16) + 0.5) / 2**16
)
_BOOTSTRAP_COUNT_TABLE = _BOOTSTRAP_COUNT_TABLE.astype(np.uint8)
_WORD_BITS = 32
# A float32 encodes 2**k as the biased exponent k + 127, stored above its 23 fraction bits.
_EXPONENT_BIAS, _FRACTION_BITS = 127, 23

_BlockIterator = Iterator[tuple[slice, np.ndarray]]


@dataclass(frozen=True)
class LeafBitmasks:
    """Bitmask lookup tables that find a row's leaf in every tree at once, without tree traversal.

    Each leaf is one bit of a word. ``admitted``, indexed by word, input, bin and tree, marks the leaves whose path
    allows that bin. ANDing the masks of a row's bins yields its leaf (Lucchese et al., "QuickScorer", 2015).
    ``values`` holds the leaf means, indexed by word, tree and the biased float32 exponent of the leaf's bit.
    """

    edges: np.ndarray
    admitted: np.ndarray
    values: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each example's mean leaf value across trees. ``inputs`` has one row per input."""
        cells, cell_indices = distinct_cells(bin_inputs(inputs, self.edges))
        _, tree_count, width = self.values.shape
        total = np.zeros(cells.shape[1])
        tree_offsets = np.arange(tree_count) * width
        step = max(1, BLOCK_ROWS // tree_count)
        for start in range(0, len(total), step):
            block = slice(start, start + step)
            for masks, values in zip(self.admitted, self.values):
                leaf_bits = reduce(
                    operator.iand,
                    (mask.take(bins, 0) for mask, bins in zip(masks, cells[:, block])),
                )
                exponent = leaf_bits.astype(np.float32).view(np.int32) >> _FRACTION_BITS
                total[block] += values.take(exponent + tree_offsets).sum(axis=1)
        return (total / tree_count)[cell_indices]


@dataclass(frozen=True)
class BinnedForest:
    """Trees in binary heap layout, one per row: node p has children 2p + 1 and 2p + 2. Unused nodes have no samples.

    A row goes right if its bin for ``split_input`` is greater than ``split_bin``. Leaves have ``split_input`` -1.
    """

    edges: np.ndarray
    split_input: np.ndarray
    split_bin: np.ndarray
    mean: np.ndarray
    samples: np.ndarray

    @classmethod
    def empty(cls, edges: np.ndarray, tree_count: int, max_depth: int) -> BinnedForest:
        """Allocate an untrained forest with the given tree count and maximum depth."""
        shape = tree_count, 2 ** (max_depth + 1) - 1
        return cls(
            edges,
            np.full(shape, -1),
            np.zeros(shape, int),
            np.zeros(shape),
            np.zeros(shape),
        )

    def add_level(self, depth: int, splits: pa.Table, center: float) -> None:
        """Apply the :func:`find_best_splits` result for each ``tree``, adding ``center`` back to the means."""
        best = {name: splits[name].to_numpy() for name in splits.column_names}
        tree = best["tree"]
        heap_idx = 2**depth - 1 + best["node"]
        if not depth:
            self.samples[tree, heap_idx], self.mean[tree, heap_idx] = (
                best["samples"],
                center + best["mean"],
            )
        is_split = (best["input"] >= 0) & (self.samples[tree, heap_idx] > 0)
        tree, heap_idx, best = (
            tree[is_split],
            heap_idx[is_split],
            {name: best[name][is_split] for name in best},
        )
        self.split_input[tree, heap_idx], self.split_bin[tree, heap_idx] = (
            best["input"],
            best["bin"],
        )
        for side, child in ("left", 2 * heap_idx + 1), ("right", 2 * heap_idx + 2):
            self.samples[tree, child], self.mean[tree, child] = (
                best[f"{side}_samples"],
                center + best[f"{side}_mean"],
            )

    def nodes_at(self, tree: int, depth: int, bins: np.ndarray) -> np.ndarray:
        """Return each row's zero-based node index within level ``depth``. Rows that reach a leaf early go left."""
        split_input = self.split_input[tree].tolist()
        split_bin = self.split_bin[tree].tolist()
        node = np.zeros(bins.shape[1], np.min_scalar_type(2**depth))
        for level in range(depth):
            goes_right = np.zeros(len(node), bool)
            for node_idx, heap_idx in enumerate(
                range(2**level - 1, 2 ** (level + 1) - 1)
            ):
                if split_input[heap_idx] >= 0:
                    goes_right |= (node == node_idx) & (
                        bins[split_input[heap_idx]] > split_bin[heap_idx]
                    )
            node += node + goes_right.view(np.uint8)
        return node

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each example's mean leaf value across trees. ``inputs`` has one row per input."""
        return self.leaves().predict(inputs)

    def leaves(self) -> LeafBitmasks:
        """Build the prediction bitmasks. A leaf above the last level maps to its leftmost descendant on that level."""
        input_idx = np.arange(len(self.edges))[:, None, None, None]
        bin_idx = np.arange(NUM_BINS)[:, None, None]
        masks, means = (
            np.ones((len(self.edges), NUM_BINS, len(self.mean), 1), bool),
            self.mean[:, :1],
        )
        for level in range(self.mean.shape[1].bit_length() - 1):
            parents, children = (
                slice(2**depth - 1, 2 ** (depth + 1) - 1)
                for depth in (level, level + 1)
            )
            split_input = self.split_input[:, parents]
            goes_right = bin_idx > self.split_bin[:, parents]
            is_other = split_input != input_idx
            child_masks = masks & (is_other | ~goes_right), masks & (
                is_other | goes_right
            ) & (split_input >= 0)
            masks = np.stack(child_masks, axis=-1).reshape(*masks.shape[:-1], -1)
            means = np.where(
                self.samples[:, children] > 0,
                self.mean[:, children],
                means.repeat(2, axis=1),
            )
        bits = np.arange(min(_WORD_BITS, means.shape[1]), dtype=np.uint32)
        masks, means = (
            np.array(np.split(table, means.shape[1] // len(bits), -1))
            for table in (masks, means)
        )
        values = np.pad(means, [(0, 0), (0, 0), (_EXPONENT_BIAS, 0)])
        return LeafBitmasks(
            self.edges, np.bitwise_or.reduce(masks << bits, axis=-1), values
        )

    def stored(self) -> pa.ListArray:
        """Convert the trees to the storage format, replacing bin indices with thresholds."""
        return stored_trees(
            self.split_input,
            self.edges[self.split_input, self.split_bin],
            self.mean,
            self.samples,
        )


def compute_bin_edges(inputs: np.ndarray) -> np.ndarray:
    """Compute approximately equal-frequency bin edges for each input. Unused edges are set to infinity."""
    edges = np.full((len(inputs), NUM_BINS - 1), np.inf)
    for input_edges, column in zip(edges, inputs):
        values, counts = np.unique(column, return_counts=True)
        cuts = np.arange(len(values) - 1)
        if len(values) > NUM_BINS:
            # Cap the counts so that a very frequent value takes one bin, leaving the rest for other values.
            ranks = np.minimum(counts, len(column) / NUM_BINS).cumsum()
            cuts = np.intersect1d(
                cuts,
                np.searchsorted(ranks, ranks[-1] * np.arange(1, NUM_BINS) / NUM_BINS),
            )
        midpoints = values[cuts] / 2 + values[cuts + 1] / 2
        input_edges[: len(cuts)] = np.where(
            midpoints < values[cuts + 1], midpoints, values[cuts]
        )
    return edges


def bin_inputs(inputs: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, the number of that input's edges strictly below it."""
    return np.array(
        [
            np.searchsorted(input_edges, column)
            for input_edges, column in zip(edges, inputs)
        ],
        np.uint8,
    )


def distinct_cells(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bin combinations (cells), with one row per input, and each example's cell index."""
    input_count, count = bins.shape
    keys = pa.Array.from_buffers(
        pa.binary(input_count), count, [None, pa.py_buffer(bins.T.tobytes())]
    )
    encoded = keys.dictionary_encode()
    cell_indices = encoded.indices.to_numpy().astype(np.intp)
    row_indices = np.empty(len(encoded.dictionary), np.intp)
    row_indices[cell_indices] = np.arange(count)
    return bins.take(row_indices, axis=1), cell_indices


def bootstrap_counts(seed: list[int], row_count: int) -> np.ndarray:
    """Sample a tree's bootstrap count for each row. Counts are deterministic per seed, so they need not be stored."""
    words = (
        np.random.PCG64(seed).random_raw((row_count + 3) // 4).astype("<u8", copy=False)
    )
    return _BOOTSTRAP_COUNT_TABLE.take(words.view("<u2")[:row_count]).astype(float)


def build_histograms(
    forest: BinnedForest,
    depth: int,
    bins: np.ndarray,
    targets: np.ndarray,
    seed: list[int],
) -> np.ndarray:
    """Compute each tree's bootstrap sample counts and target sums by node at ``depth``, input and bin."""
    tree_count = len(forest.mean)
    node_count = 2**depth
    input_count = len(bins)
    # Rows with identical bins follow the same path, so pre-aggregate them unless most rows are unique.
    cells, cell_indices = distinct_cells(bins)
    if 2 * cells.shape[1] > len(targets):
        cells, cell_indices = bins, None
    # Build joint histograms over pairs of inputs to halve the number of passes over the cells.
    padded = np.pad(cells, [(0, input_count % 2), (0, 0)]).astype(
        np.min_scalar_type(node_count * NUM_BINS**2)
    )
    pairs = padded[::2] * NUM_BINS + padded[1::2]
    sums = np.empty((tree_count, node_count, len(padded), NUM_BINS), complex)
    joint = np.empty((len(pairs), node_count, NUM_BINS, NUM_BINS), complex)
    for tree in range(tree_count):
        joint.fill(0)
        nodes = forest.nodes_at(tree, depth, cells)
        row_stats = _bootstrap_weighted_stats(targets, seed, tree)
        for block, stats in (
            row_stats
            if cell_indices is None
            else _aggregate_by_cell(row_stats, cell_indices, len(nodes))
        ):
            node_offsets = nodes[block].astype(pairs.dtype) * NUM_BINS**2
            for histogram, pair in zip(joint, pairs):
                np.add.at(
                    histogram.reshape(-1),
                    (node_offsets + pair[block]).astype(np.intp),
                    stats,
                )
        sums[tree, :, ::2], sums[tree, :, 1::2] = (
            joint.sum(axis).swapaxes(0, 1) for axis in (3, 2)
        )
    return np.stack([sums.real, sums.imag], axis=1)[:, :, :, :input_count]


def find_best_splits(sums: np.ndarray) -> dict[str, np.ndarray]:
    """Find each node's split with the lowest squared error, from one tree's histograms. Input -1 means no split."""
    left = sums.cumsum(axis=-1)[..., :-1]
    right = sums[..., ::-1].cumsum(axis=-1)[..., -2::-1]
    (left_samples, left_sum), (right_samples, right_sum) = (
        side.reshape(*sums.shape[:2], -1) for side in (left, right)
    )
    left_mean = left_sum / np.maximum(left_samples, 1)
    right_mean = right_sum / np.maximum(right_samples, 1)
    mean_diff = np.abs(left_mean - right_mean)
    gain = (
        np.sqrt(left_samples * right_samples)
        * mean_diff
        * (mean_diff > _ROUNDING_TOLERANCE * np.abs(left_mean))
    )
    node = np.arange(len(gain))
    best_split = gain.argmax(axis=1)
    samples, total = sums[:, :, 0].sum(axis=-1)
    return {
        "node": node,
        "input": np.where(gain[node, best_split] > 0, best_split // (NUM_BINS - 1), -1),
        "bin": best_split % (NUM_BINS - 1),
        "samples": samples,
        "mean": total / np.maximum(samples, 1),
        "left_samples": left_samples[node, best_split],
        "left_mean": left_mean[node, best_split],
        "right_samples": right_samples[node, best_split],
        "right_mean": right_mean[node, best_split],
    }


def _bootstrap_weighted_stats(
    targets: np.ndarray, seed: list[int], tree: int
) -> _BlockIterator:
    """Yield blocks of bootstrap counts and weighted targets, packed as complex numbers so one pass sums both."""
    buffer = np.empty(BLOCK_ROWS, complex)
    for start in range(0, len(targets), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        stats = buffer[: len(targets) - start]
        stats.real = weights = bootstrap_counts([*seed, start, tree], len(stats))
        np.multiply(weights, targets[block], out=stats.imag)
        yield block, stats


def _aggregate_by_cell(
    row_stats: _BlockIterator, cell_indices: np.ndarray, cell_count: int
) -> _BlockIterator:
    totals = np.zeros(cell_count, complex)
    for block, stats in row_stats:
        np.add.at(totals, cell_indices[block], stats)
    yield slice(None), totals
