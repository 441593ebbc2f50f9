"""Fitting random forests on millions of days, with one pass over them for each level of all their trees.

The days are binned and dealt into parts once. For each level, every part sums its rows into histograms, and those
are shuffled by tree to choose the splits. Parts and draws are a function of a forest's own data, never of the cluster
or of the forests that it shares the passes with.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    isnotnull,
    lit,
    posexplode,
    when,
)

from wattloom.functions.numeric import shuffle_key
from wattloom.kernels.forest_parts import (
    PartLayout,
    choose_splits,
    dealt_pieces,
    example_matrix,
    histograms_by_tree,
    pack_part,
)
from wattloom.kernels.histograms import BLOCK_ROWS, BinnedForest, compute_bin_edges
from wattloom.kernels.lists import to_numpy
from wattloom.kernels.site_training import ForestSettings
from wattloom.operators.daily import DAY_KEY
from wattloom.runtime import checkpoint, estimate_task_count

_BIN_EDGE_SAMPLE_ROWS = 30_000
_MAX_BLOCKS_PER_PART = 32
_FORESTS_PER_BATCH = 8
_SUMS_SCHEMA = "forest long, part long, tree long, sums binary"
_SPLITS_SCHEMA = (
    "forest long, tree long, node long, input long, bin long, samples double, mean double,"
    " left_samples double, left_mean double, right_samples double, right_mean double"
)


@dataclass(frozen=True)
class TrainingSet:
    """What one forest learns from: the ``count`` days on which ``chosen`` is true."""

    inputs: list[Column]
    target: Column
    chosen: Column
    count: int


def fit_forest(
    days: DataFrame,
    inputs: list[Column],
    target: Column,
    row_count: int,
    settings: ForestSettings,
) -> BinnedForest:
    """The :func:`fit_forests` of a single forest on all ``row_count`` days."""
    return fit_forests(
        days, [TrainingSet(inputs, target, lit(True), row_count)], settings
    )[0]


def fit_forests(
    days: DataFrame, examples: list[TrainingSet], settings: ForestSettings
) -> list[BinnedForest]:
    """For each set of examples, least-squares trees on bootstrap samples of all of them. Forests share their jobs.

    Every split tries 32 bins of every input. As in MLlib, a sample of the days says where the bins begin.
    """
    groups = [
        examples[start : start + _FORESTS_PER_BATCH]
        for start in range(0, len(examples), _FORESTS_PER_BATCH)
    ]
    return [
        forest
        for group in groups
        for forest in _fit_forest_batch(days, group, settings)
    ]


def prediction(forest: BinnedForest, inputs: list[Column]) -> Column:
    """What the forest makes of the inputs."""
    leaves = forest.leaves()

    @arrow_udf("double")
    def predicted(*columns: pa.Array) -> pa.Array:
        return pa.array(
            leaves.predict(np.array([to_numpy(column) for column in columns]))
        )

    return predicted(*(value.cast("double") for value in inputs))


def _fit_forest_batch(
    days: DataFrame, examples: list[TrainingSet], settings: ForestSettings
) -> list[BinnedForest]:
    cells = [
        when(own.chosen, array(*(x.cast("double") for x in (*own.inputs, own.target))))
        for own in examples
    ]
    rows = days.select(
        *DAY_KEY, *(own.alias(f"example_{number}") for number, own in enumerate(cells))
    )
    layouts = _build_layouts(rows, examples)
    tasks = estimate_task_count(
        days.sparkSession,
        sum(own.count for own in examples),
        _MAX_BLOCKS_PER_PART * BLOCK_ROWS,
    )
    parts = checkpoint(_partition_training_data(rows, layouts, tasks))

    forests = [
        BinnedForest.empty(layout.edges, settings.trees, settings.max_depth)
        for layout in layouts
    ]
    for depth in range(settings.max_depth):
        splits = _find_splits(parts, forests, depth, settings.seed)
        for number, (forest, layout) in enumerate(zip(forests, layouts)):
            forest.add_level(
                depth, splits.filter(pc.field("forest") == number), layout.center
            )
    return forests


def _build_layouts(rows: DataFrame, examples: list[TrainingSet]) -> list[PartLayout]:
    is_sampled = [
        col("lot") % math.ceil(own.count / _BIN_EDGE_SAMPLE_ROWS) == 0
        for own in examples
    ]
    sampled = array(
        *(
            when(condition, col(f"example_{number}"))
            for number, condition in enumerate(is_sampled)
        )
    )
    drawn = rows.withColumn("lot", shuffle_key("bins", *DAY_KEY)).filter(
        reduce(operator.or_, is_sampled)
    )
    samples = (
        drawn.select(posexplode(sampled).alias("forest", "cells"))
        .filter(isnotnull("cells"))
        .toArrow()
    )

    def layout(number: int, own: TrainingSet) -> PartLayout:
        sample = example_matrix(
            samples.filter(pc.field("forest") == number)["cells"], len(own.inputs)
        )
        # Every part sends histograms of its own, so parts grow in number and in size alike, up to a bound.
        blocks = own.count / BLOCK_ROWS
        part_count = math.ceil(
            max(min(blocks, 1.5 * math.sqrt(blocks)), blocks / _MAX_BLOCKS_PER_PART)
        )
        return PartLayout(
            part_count, compute_bin_edges(sample[:-1]), np.median(sample[-1])
        )

    return [layout(number, own) for number, own in enumerate(examples)]


def _partition_training_data(
    rows: DataFrame, layouts: list[PartLayout], tasks: int
) -> DataFrame:
    """One row per forest and part. They go to the tasks in turn, so each task gets its share of every forest."""
    keys = ", ".join(
        f"{name} array<{kind}>" for name, kind in rows.select(DAY_KEY).dtypes
    )
    pieces = rows.withColumn("lot", shuffle_key("part", *DAY_KEY)).mapInArrow(
        partial(dealt_pieces, layouts=layouts, key=DAY_KEY),
        f"forest long, part long, {keys}, bins array<tinyint>, targets array<double>",
    )
    *first_parts, part_count = accumulate(
        (layout.part_count for layout in layouts), initial=0
    )
    numbered = pieces.withColumn(
        "number",
        (lit(first_parts)[col("forest").cast("int")] + pieces.part).cast("int"),
    )
    grouped = numbered.repartitionById(min(tasks, part_count), "number").groupBy(
        "number"
    )
    schema = "forest long, part long, bins binary, targets binary"
    return grouped.applyInArrow(lambda own: pack_part(own, DAY_KEY), schema)


def _find_splits(
    parts: DataFrame, forests: list[BinnedForest], depth: int, seed: int
) -> pa.Table:
    """One row per forest, tree and node of one depth."""
    sums = parts.mapInArrow(
        partial(histograms_by_tree, forests=forests, depth=depth, seed=seed),
        _SUMS_SCHEMA,
    )
    return (
        sums.groupBy("forest", "tree")
        .applyInArrow(lambda own: choose_splits(own, depth), _SPLITS_SCHEMA)
        .toArrow()
    )
