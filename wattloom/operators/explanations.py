"""Explain model predictions with exact Shapley values for the inputs of every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from wattloom.functions.display import contribution_text, direction
from wattloom.functions.numeric import EPSILON, snap_to_zero
from wattloom.functions.projection import with_columns_once
from wattloom.kernels.shapley import ATTRIBUTION_FIELDS, compute_bucket_attributions
from wattloom.operators.answers import INPUT_KEY
from wattloom.operators.buckets import BUCKET, apply_cogrouped
from wattloom.operators.scoring import Scores
from wattloom.runtime import checkpoint
from wattloom.sources.registries import MODEL_KEY


def explain_path_dependent(scores: Scores) -> DataFrame:
    """Return one row per run with its path-dependent Shapley ``contributions``.

    At a split on an absent input, both branches are weighted by their share of the training rows.
    The scores must have been computed using ``with_inputs``.
    """
    return _compute_contributions(
        explode_runs(scores), scores.buckets.copy(scores.models), []
    )


def explain_against_background(scores: Scores, min_inputs: int = 1) -> DataFrame:
    """Return one row per run with its ``contributions``, replacing absent inputs with their ``background`` value.

    The background is the input's mean over all runs of the model. Only models with at least ``min_inputs``
    inputs are explained.
    """
    runs = checkpoint(explode_runs(scores).filter(size("input_values") >= min_inputs))
    return _compute_contributions(
        runs,
        scores.buckets.copy(scores.models.join(compute_background(runs), MODEL_KEY)),
        ["background"],
    )


def explode_runs(scores: Scores) -> DataFrame:
    """Return one row per request and executed model, with its ``prediction`` and ``input_values``."""
    runs = scores.rows.select("*", explode("runs").alias("model_id", "run"))
    bucket_columns = [BUCKET] if scores.buckets else []
    return runs.select(
        "request_id", *bucket_columns, *MODEL_KEY, "run.prediction", "run.input_values"
    )


def compute_background(runs: DataFrame) -> DataFrame:
    """Compute each model's ``background``: the mean of every input over its runs."""
    # Clamp to [min, max] so rounding error can't push the mean of a constant input across a split threshold.
    mean = greatest(least(avg("value"), F.max("value")), F.min("value"))
    return (
        runs.select(*MODEL_KEY, posexplode("input_values").alias("input_pos", "value"))
        .groupBy(INPUT_KEY)
        .agg(mean.alias("mean"))
        .groupBy(MODEL_KEY)
        .agg(
            sort_array(collect_list(struct("input_pos", "mean")))["mean"].alias(
                "background"
            )
        )
    )


def explode_contributions(attributions: DataFrame) -> DataFrame:
    """Return one row per run and input, with ``input_pos``, ``input_name``, ``input_value`` and ``contribution``."""
    return _extract_input_values(
        attributions.select("*", explode(_positions()).alias("input_pos"))
    )


def rank_inputs(attributions: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank each run's inputs by absolute contribution, keeping the top ``limit`` if given.

    Returns the rows of :func:`explode_contributions` with the 1-based rank in ``place``.
    """
    top_positions = _top_contribution_positions(
        size("contributions") if limit is None else limit
    )
    ranked = attributions.select(
        "*", posexplode(top_positions).alias("place", "input_pos")
    )
    return _extract_input_values(ranked.withColumn("place", col("place") + 1))


def top_inputs(
    attributions: DataFrame, limit: int, *, worded: bool = False
) -> DataFrame:
    """Return each prediction's top contributing inputs and their direction, plus a ``sentence`` if ``worded``."""
    sentence = contribution_text(
        *map(col, ("output_unit", "input_name", "input_value", "contribution"))
    )
    return rank_inputs(attributions, limit).select(
        "request_id",
        *MODEL_KEY,
        "place",
        "input_name",
        "input_value",
        "contribution",
        direction(col("contribution")).alias("direction"),
        *([sentence.alias("sentence")] if worded else []),
    )


def input_importance(attributions: DataFrame) -> DataFrame:
    """Compute each model input's mean absolute contribution and the number of runs in which it ranked first."""
    return (
        explode_contributions(
            attributions.withColumn("strongest", _top_contribution_positions(1)[0])
        )
        .groupBy(*INPUT_KEY, "input_name")
        .agg(
            count("*").alias("runs"),
            avg(F.abs("contribution")).alias("mean_abs_contribution"),
            count_if(col("input_pos") == col("strongest")).alias("times_first"),
        )
    )


def _compute_contributions(
    runs: DataFrame, models: DataFrame, extra_columns: list[str]
) -> DataFrame:
    passthrough_columns = ["input_names", "output_unit", *extra_columns]
    forests = models.withColumn("input_names", col("inputs.input_name")).select(
        BUCKET, *MODEL_KEY, "trees", "centers", "spreads", *passthrough_columns
    )
    fields = [
        *runs.schema,
        *(forests.schema[name] for name in passthrough_columns),
        *StructType.fromDDL(ATTRIBUTION_FIELDS),
    ]
    attributions = apply_cogrouped(
        runs,
        forests,
        BUCKET,
        lambda bucket_runs, bucket_models: compute_bucket_attributions(
            bucket_runs, bucket_models, passthrough_columns
        ),
        StructType(fields),
    )
    raw_df = attributions.withColumnRenamed("contributions", "raw")
    return with_columns_once(raw_df, contributions=transform("raw", snap_to_zero)).drop(
        "raw"
    )


def _positions() -> Column:
    return sequence(lit(0), size("contributions") - 1)


def _extract_input_values(df: DataFrame) -> DataFrame:
    array_columns = {
        "input_name": "input_names",
        "input_value": "input_values",
        "contribution": "contributions",
    }
    if "background" in df.columns:
        array_columns["background"] = "background"
    return df.withColumns(
        {name: col(array)[col("input_pos")] for name, array in array_columns.items()}
    )


def _top_contribution_positions(limit: Column | int) -> Column:
    """Return the positions of the largest absolute contributions. Ties within ``EPSILON`` go to the earlier input."""

    def get_magnitude(position: Column) -> Column:
        return F.abs(col("contributions")[position])

    def update_argmax(best: Column, position: Column) -> Column:
        return when(
            get_magnitude(position) <= get_magnitude(best) + EPSILON, best
        ).otherwise(position)

    def append_next_largest(selected: Column, _: Column) -> Column:
        remaining = array_except(_positions(), selected)
        return array_append(
            selected, aggregate(remaining, lit(None).cast("int"), update_argmax)
        )

    return aggregate(
        F.slice("contributions", 1, limit),
        F.array().cast("array<int>"),
        append_next_largest,
    )
