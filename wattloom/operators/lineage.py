"""Analyze dependencies and lineage within each registry, based on the output of ``parse_registries``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    asc_nulls_last,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    row_number,
    size,
    transform,
    when,
)

from wattloom.functions.graphs import bfs_layers, longest_path_length
from wattloom.functions.projection import with_columns_once
from wattloom.sources.registries import MODEL_KEY, explode_models


def trace_dependencies(parsed: DataFrame) -> DataFrame:
    """Return each declared model with its transitive dependencies.

    ``upstream`` groups dependency IDs by distance, direct dependencies first. ``model_level`` is the length of the
    longest dependency path, or null for models in or downstream of a cycle. Sorting by ``ancestors`` gives a
    topological order of the models that are not ``on_cycle``.
    """
    dependencies = col("dependencies")
    edges = col("edges")
    models = with_columns_once(
        explode_models(parsed), upstream=bfs_layers(dependencies, edges)
    )
    return models.withColumns(
        {
            "on_cycle": array_contains(flatten("upstream"), col("model_id")),
            "ancestors": size(array_remove(flatten("upstream"), col("model_id"))),
            "model_level": longest_path_length(dependencies, edges),
        }
    )


def compute_model_levels(parsed: DataFrame) -> DataFrame:
    """Return each model's level, ancestor count and position in the training order."""
    has_level = col("model_level").isNotNull()
    registry_window = Window.partitionBy("registry_id").orderBy(
        asc_nulls_last("model_level"), "graph_pos"
    )
    run_order = when(has_level, row_number().over(registry_window)).alias("run_order")
    return trace_dependencies(parsed).select(
        *MODEL_KEY, "model_level", "ancestors", run_order
    )


def producers(parsed: DataFrame) -> DataFrame:
    """Return each output's producer model, its unit in that model and the number of models that declare it."""
    outputs = parsed.select(
        "registry_id", "models", explode("producers").alias("output_name", "model_id")
    )
    candidates = expr(
        "filter(models.outputs, outputs -> array_contains(outputs.name, output_name))"
    )
    declarations = expr(
        "filter(flatten(models.outputs), output -> output.name = output_name)"
    )
    return outputs.select(
        "registry_id",
        "output_name",
        "model_id",
        element_at(declarations, -1)["unit"].alias("unit"),
        size(candidates).alias("candidates"),
    )


def required_models(parsed: DataFrame) -> DataFrame:
    """Return the model IDs each application needs, with their shortest distance from a required output's producer."""
    applications = parsed.select(
        "registry_id", "edges", "producers", inline("applications")
    )
    producer_ids = array_compact(
        transform("required_outputs", lambda name: col("producers")[name])
    )
    reachable = _explode_layers(
        applications, bfs_layers(producer_ids, col("edges")), "model_id"
    )
    is_declared = map_contains_key("edges", col("model_id")).alias("is_declared")
    return reachable.select(
        "registry_id", "application_id", "model_id", "distance", is_declared
    )


def feature_lineage(parsed: DataFrame) -> DataFrame:
    """For each output and upstream sensor feature, return the number of consuming models and their minimum distance."""
    sensors = expr(
        "transform(models, model -> filter(model.inputs, input -> input.kind = 'sensor').input_name)"
    )
    outputs = parsed.withColumn(
        "sensors_of", map_from_arrays("models.model_id", sensors)
    ).select(
        "registry_id",
        "edges",
        "sensors_of",
        explode("producers").alias("output_name", "producer"),
    )
    return (
        _explode_layers(
            outputs, bfs_layers(array("producer"), col("edges")), "model_id"
        )
        .withColumn(
            "feature_name", explode(array_distinct(col("sensors_of")[col("model_id")]))
        )
        .groupBy("registry_id", "output_name", "feature_name")
        .agg(
            count("*").cast("int").alias("models"), F.min("distance").alias("distance")
        )
    )


def load_failure_impact(models: DataFrame) -> DataFrame:
    """Pair each unloadable model ID with every other model downstream of it.

    Expects the output of :func:`trace_dependencies` with an added boolean ``loadable`` column. Undeclared
    dependencies also count as unloadable.
    """
    loadable_ids = collect_set(when(col("loadable"), col("model_id"))).over(
        Window.partitionBy("registry_id")
    )
    pairs = _explode_layers(
        models.withColumn("loadable_ids", loadable_ids), col("upstream"), "missing_id"
    )
    is_missing = ~array_contains("loadable_ids", col("missing_id")) & (
        col("missing_id") != col("model_id")
    )
    return pairs.filter(is_missing).select(
        "registry_id",
        "missing_id",
        col("model_id").alias("affected_id"),
        (col("distance") + 1).alias("distance"),
        col("loadable").alias("affected_loadable"),
    )


def problems(parsed: DataFrame) -> DataFrame:
    """Return the ``problem`` and ``subject`` of each issue that would break or silently alter training and serving."""
    edges = col("edges")
    declared_ids = map_keys(edges)
    checks = {
        "unreadable": when(~col("readable"), array("registry_name")),
        "repeated_id": array_compact("repeated_ids"),
        "undeclared_dependency": array_except(flatten(map_values(edges)), declared_ids),
        "cycle": F.filter(
            declared_ids,
            lambda id_: array_contains(flatten(bfs_layers(edges[id_], edges)), id_),
        ),
        "shared_output": expr(
            "filter(map_keys(producers),"
            " name -> size(filter(models, model -> array_contains(model.outputs.name, name))) > 1)"
        ),
        "unproduced_output": array_except(
            flatten("applications.required_outputs"), map_keys("producers")
        ),
    }
    subjects_by_problem = map_from_arrays(lit(list(checks)), array(*checks.values()))
    check_results = parsed.select(
        "registry_id", explode(subjects_by_problem).alias("problem", "subjects")
    )
    return check_results.select(
        "registry_id", "problem", explode("subjects").alias("subject")
    )


def _explode_layers(df: DataFrame, layers: Column, name: str) -> DataFrame:
    return df.select("*", posexplode(layers).alias("distance", "layer")).withColumn(
        name, explode("layer")
    )
