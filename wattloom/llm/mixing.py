"""Mix corpus sources using weights that vary over the course of training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from wattloom.functions.projection import let, with_columns_once
from wattloom.llm.columns import array_sum, restore_columns, stash_columns
from wattloom.llm.prefix_scan import fraction_bucket, prefix_scan, shuffled_scan
from wattloom.operators.lookup import USES, LookupTable
from wattloom.operators.ordering import with_global_row_number
from wattloom.runtime import checkpoint_with_metrics


def mix_sources(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Build the training sequence, with one row per use of a ``doc_id, source`` document, sorted by ``position``.

    ``schedules`` defines ``weights`` for each ``source`` at evenly spaced points from the start (0) to the end (1) of
    training, linearly interpolated. ``budget`` times the total ``size`` of all documents is allocated to the sources
    in proportion to their schedule integrals. Each ``target`` is capped at ``max_epochs`` times ``source_size``, and
    the excess is redistributed. Each source is read in a seeded order, repeated every epoch. A document's ``position``
    is the point in training where its source's cumulative demand reaches the document's midpoint. Documents are never
    split, so each source ends within half a document of its target.

    Adds ``size, source_size, target, copies, epoch, position``, replacing existing columns with those names.
    ``keep_unused`` appends documents with zero copies, with a null epoch and position: those beyond the target, those
    with a zero or null size, and those whose source has no schedule. Null and negative weights are treated as 0, and
    if a source has several schedules, the maximum is used. A null source is treated as its own source, null ids and
    duplicate rows are treated as regular documents, and position ties are broken by id. Empty input produces empty
    output.
    """
    size = greatest(size.cast("long"), lit(0))
    sized = stash_columns(
        documents, doc_id=col("doc_id"), source=col("source"), size=size
    )
    scan = shuffled_scan(sized, seed, read_before=col("size"))
    sources = scan.groups.withColumnRenamed("read_before", "source_size")
    targets = LookupTable(
        _with_targets(_with_integrals(sources, schedules), budget, max_epochs), "source"
    )

    midpoints = transform(
        sequence(lit(0), lit(max(math.ceil(max_epochs) - 1, 0))),
        lambda epoch: epoch * col("source_size") + col("read_before") + col("size") / 2,
    )
    within_target = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        within_target, lambda midpoint: _position_at_share(midpoint / col("target"))
    )
    scheduled = with_columns_once(targets.attach_to(scan.rows), positions=positions)
    exploded_positions = (posexplode_outer if keep_unused else posexplode)(
        "positions"
    ).alias("epoch", "position")
    samples = scheduled.select(
        "*", F.size("positions").alias("copies"), exploded_positions
    )
    ordered = samples.orderBy(asc_nulls_last("position"), "doc_id")
    return restore_columns(
        ordered,
        documents,
        "size",
        "source_size",
        "target",
        "copies",
        "epoch",
        "position",
    )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: list[list[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the documents' sources, sorted by code point with nulls last."""
    sources = documents.select(
        "source", col("source").isNull().alias("unnamed")
    ).distinct()
    schedule = array(*(lit(list(map(float, weights))) for weights in schedules))[
        (col("number") - 1) % len(schedules)
    ]
    return with_global_row_number(sources, ["unnamed", "source"], "number").select(
        "source", schedule.alias("weights")
    )


def with_sequence_numbers(df: DataFrame, position_col: str = "position") -> DataFrame:
    """Add or replace ``sequence_no``, a gapless zero-based index ordered by ``position_col`` and then ``doc_id``.

    The order is independent of storage layout and partitioning. Duplicate rows get consecutive numbers, and null
    positions sort first. If the position column is missing, the order is undefined and ``sequence_no`` is null.
    """
    if position_col not in df.columns:
        return df.withColumn("sequence_no", lit(None).cast("long"))
    stashed = stash_columns(df, position=col(position_col), doc_id=col("doc_id"))
    bucket = fraction_bucket(df.sparkSession, col("position"))
    numbered = prefix_scan(
        stashed, [], bucket, ["position", "doc_id"], {"sequence_no": lit(1)}
    )
    return restore_columns(numbered.rows, df, "sequence_no")


def _with_integrals(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add each source's ``weights`` (at least two) and the cumulative ``integrals`` of its schedule at each knot."""
    unique_schedules = schedules.groupBy("source").agg(
        F.max("weights").alias("weights"), lit(1).alias(USES)
    )
    weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    constant_weights = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)

    def integrate_to_knot(weight: Column, knot: Column) -> Column:
        trapezoid_sum = (
            array_sum(F.slice("weights", 1, knot), "double")
            + (weight - col("weights")[0]) / 2
        )
        return trapezoid_sum / (F.size("weights") - 1)

    return (
        LookupTable(unique_schedules, "source")
        .attach_to(sources)
        .withColumn(
            "weights", when(F.size("weights") > 1, weights).otherwise(constant_weights)
        )
        .withColumn("integrals", transform("weights", integrate_to_knot))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate each ``target`` by water-filling until the budget is used up or every weighted source is capped."""
    sources, total_size = checkpoint_with_metrics(sources, F.sum("source_size"))
    weight = element_at("integrals", -1)
    cap = col("source_size") * float(max_epochs)
    scale, prev_active_count = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        capped_size, active_weight, active_count = sources.agg(
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            count_if(~is_capped),
        ).first()
        if not active_weight or active_count == prev_active_count:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = max(scale, (budget * total_size - (capped_size or 0)) / active_weight)
        prev_active_count = active_count


def _position_at_share(share: Column) -> Column:
    """Return the position where a source reaches ``share`` of its demand by inverting its piecewise quadratic integral."""
    weights = col("weights")
    integrals = col("integrals")
    demand = share * element_at(integrals, -1)
    intervals = F.size(weights) - 1

    def solve_from_knot(knot: Column) -> Column:
        area = (demand - integrals[knot]) * intervals
        base = weights[knot]
        slope = weights[knot + 1] - weights[knot]
        offset = try_divide(
            2 * area, base + sqrt(greatest(base * base + 2 * slope * area, lit(0.0)))
        )
        return (knot + least(offset, lit(1.0))) / intervals

    return let(
        F.size(F.filter(integrals, lambda integral: integral < demand)) - 1,
        solve_from_knot,
    )
