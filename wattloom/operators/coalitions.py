"""Shapley values for any model expressed as a Column, by exploding each run into input coalitions and aggregating.

A coalition uses the run's values for its members and background values for all other inputs. An input's Shapley value
is a weighted sum of the coalition values, with weights that depend only on the number of inputs. All coalitions of
a run are generated and summed within one task, so they are never shuffled.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, get, lit, when

from wattloom.functions.numeric import SEED, snap_to_zero
from wattloom.operators.explanations import compute_background, explode_runs
from wattloom.operators.formula_scoring import FormulaCascade
from wattloom.operators.scoring import Scores
from wattloom.runtime import broadcast_if_small, checkpoint, prepare_lookup_table
from wattloom.sources.registries import MODEL_KEY

MAX_EXACT_INPUTS = 10
SAMPLED_PERMUTATIONS = 512

_COALITION_SCHEMA = pa.schema(
    {
        "width": pa.int32(),
        "members": pa.list_(pa.bool_()),
        "weights": pa.list_(pa.float64()),
    }
)


def attribute_formulas(
    scores: Scores,
    cascade: FormulaCascade,
    num_permutations: int = SAMPLED_PERMUTATIONS,
) -> DataFrame:
    """Return one row per formula run with its Shapley ``contributions``, using ``background`` for absent inputs.

    The background is the input's mean over all runs of the model. Values are exact for up to ten inputs. Above that,
    they are averaged over ``num_permutations`` seeded permutations and their reverses (antithetic sampling): they still
    sum to the prediction minus the background prediction, and remain exact if interactions are at most pairwise.
    They are null if the formula is undefined for any of the run's coalitions.
    """
    models = list(cascade.runnable.values())
    widths = {len(model.inputs) for model in models}
    positions = range(max(widths, default=1))
    exploded_df = checkpoint(explode_runs(scores))
    metadata_df = scores.models.select(
        *MODEL_KEY, col("inputs.input_name").alias("input_names"), "output_unit"
    )
    runs_df = exploded_df.join(
        prepare_lookup_table(
            compute_background(exploded_df).join(metadata_df, MODEL_KEY)
        ),
        MODEL_KEY,
    )

    masked_inputs = [
        when(get("members", i), get("input_values", i)).otherwise(get("background", i))
        for i in positions
    ]
    coalition_values = [
        when(col("model_id") == model.model_id, model.formula.over("mixed"))
        for model in models
    ]
    is_defined = count("worth") == count("*")
    shapley_values = [
        when(is_defined, snap_to_zero(F.sum(col("worth") * get("weights", i))))
        for i in positions
    ]
    contributions_df = (
        runs_df.withColumn("width", F.size("input_values"))
        .join(_coalition_table(runs_df.sparkSession, widths, num_permutations), "width")
        .withColumn("mixed", array(*masked_inputs))
        .withColumn("worth", coalesce(*coalition_values, lit(None).cast("double")))
        .groupBy("request_id", "model_id", "width")
        .agg(F.slice(array(*shapley_values), 1, "width").alias("contributions"))
    )
    return runs_df.join(contributions_df.drop("width"), ["request_id", "model_id"])


def coalition_weights(
    width: int, num_permutations: int = SAMPLED_PERMUTATIONS
) -> dict[frozenset[int], list[float]]:
    """Map each evaluated coalition to its weight in each input's Shapley value, for a model with ``width`` inputs."""
    weights = defaultdict(lambda: [0.0] * width)
    for coalition, input_pos, weight in (
        _exact_marginal_terms(width)
        if width <= MAX_EXACT_INPUTS
        else _sampled_marginal_terms(width, num_permutations)
    ):
        weights[frozenset([*coalition, input_pos])][input_pos] += weight
        weights[frozenset(coalition)][input_pos] -= weight
    return weights


def _exact_marginal_terms(width: int) -> Iterator[tuple[tuple[int, ...], int, float]]:
    """Yield each coalition and added input, weighted by the fraction of permutations in which that addition occurs."""
    for input_pos in range(width):
        for size in range(width):
            for coalition in combinations(set(range(width)) - {input_pos}, size):
                yield coalition, input_pos, 1 / (width * math.comb(width - 1, size))


def _sampled_marginal_terms(
    width: int, num_permutations: int
) -> Iterator[tuple[list[int], int, float]]:
    rng = random.Random(SEED)
    for permutation in (
        rng.sample(range(width), width) for _ in range(num_permutations)
    ):
        for order in permutation, permutation[::-1]:
            yield from (
                (order[:i], input_pos, 1 / (2 * num_permutations))
                for i, input_pos in enumerate(order)
            )


def _coalition_table(
    spark: SparkSession, widths: set[int], num_permutations: int
) -> DataFrame:
    rows = [
        {
            "width": width,
            "members": [input_pos in members for input_pos in range(width)],
            "weights": weights,
        }
        for width in widths
        for members, weights in coalition_weights(width, num_permutations).items()
    ]
    coalitions_df = spark.createDataFrame(pa.Table.from_pylist(rows, _COALITION_SCHEMA))
    return broadcast_if_small(coalitions_df, len(rows))
