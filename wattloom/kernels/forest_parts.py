"""Task functions for histogram-based training: partition binned examples, build histograms, and select splits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.kernels.histograms import (
    NUM_BINS,
    BinnedForest,
    find_best_splits,
    bin_inputs,
    build_histograms,
)
from wattloom.kernels.lists import ArrowColumn, to_lists, to_numpy


@dataclass(frozen=True)
class PartLayout:
    """Storage layout of one forest's examples: partition count, bin ``edges``, and the target offset ``center``."""

    part_count: int
    edges: np.ndarray
    center: float


def example_matrix(examples: ArrowColumn, input_count: int) -> np.ndarray:
    """Convert example lists to a matrix with one row per input and a final target row. Null lists are skipped."""
    return to_numpy(pc.list_flatten(examples)).reshape(-1, input_count + 1).T


def dealt_pieces(
    batches: Iterator[pa.RecordBatch], layouts: list[PartLayout], key: list[str]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and partition it by ``lot``, emitting one row of lists per forest and partition."""
    for batch in batches:
        for forest_idx, layout in enumerate(layouts):
            examples = batch[f"example_{forest_idx}"]
            matrix = example_matrix(examples, len(layout.edges))
            if not np.isfinite(matrix).all():
                raise ValueError(
                    "A forest can't learn from values that are NaN or infinite."
                )
            rows = batch.select([*key, "lot"]).filter(examples.is_valid())
            row_parts = to_numpy(rows["lot"]) % layout.part_count
            order, (parts, sizes) = np.argsort(row_parts, kind="stable"), np.unique(
                row_parts, return_counts=True
            )
            bins = bin_inputs(matrix[:-1], layout.edges).view(np.int8).T[order]
            yield pa.record_batch(
                {
                    "forest": np.full(len(parts), forest_idx),
                    "part": parts,
                    **{name: to_lists(rows[name].take(order), sizes) for name in key},
                    "bins": to_lists(bins.ravel(), sizes * len(layout.edges)),
                    "targets": to_lists(matrix[-1, order] - layout.center, sizes),
                }
            )


def pack_part(fragments: pa.Table, key: list[str]) -> pa.Table:
    """Pack one partition's :func:`dealt_pieces` output into a single row, sorted so input order has no effect."""
    *keys, flat_bins, targets = (
        pc.list_flatten(fragments[name]).combine_chunks()
        for name in (*key, "bins", "targets")
    )
    bins = to_numpy(flat_bins).reshape(len(targets), -1).T
    columns = {str(i): column for i, column in enumerate([*keys, *bins, targets])}
    order = to_numpy(
        pc.sort_indices(
            pa.record_batch(columns), [(name, "ascending") for name in columns]
        )
    )
    packed = {
        "bins": [bins[:, order].tobytes()],
        "targets": [to_numpy(targets)[order].tobytes()],
    }
    return pa.table(
        {"forest": fragments["forest"][:1], "part": fragments["part"][:1], **packed}
    )


def histograms_by_tree(
    batches: Iterator[pa.RecordBatch],
    forests: list[BinnedForest],
    depth: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row of histogram ``sums`` per tree for each partition packed by :func:`pack_part`."""
    for batch in batches:
        for part in batch.to_pylist():
            targets = np.frombuffer(part["targets"])
            bins = np.frombuffer(part["bins"], np.uint8).reshape(-1, len(targets))
            sums = build_histograms(
                forests[part["forest"]], depth, bins, targets, [seed, part["part"]]
            )
            ids = {name: [part[name]] * len(sums) for name in ("forest", "part")}
            yield pa.record_batch(
                {
                    **ids,
                    "tree": range(len(sums)),
                    "sums": [tree.tobytes() for tree in sums],
                }
            )


def choose_splits(parts: pa.Table, depth: int) -> pa.Table:
    """Return the best split per node of one tree. Partitions are summed in order to keep rounding deterministic."""
    total = sum(
        np.frombuffer(part.as_buffer()) for part in parts.sort_by("part")["sums"]
    )
    ids = {name: pa.repeat(parts[name][0], 2**depth) for name in ("forest", "tree")}
    return pa.table(ids | find_best_splits(total.reshape(2, 2**depth, -1, NUM_BINS)))
