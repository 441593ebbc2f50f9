"""Resolve requested outputs to the models that must run to produce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    sort_array,
    struct,
    transform,
    when,
)

from wattloom.functions.projection import with_columns_once
from wattloom.operators.buckets import BucketAssignment


def build_serving_graphs(parsed_registries: DataFrame, models: DataFrame) -> DataFrame:
    """Build one compact row per registry with its ``producers``, ``applications`` and ``runnable`` models.

    ``models`` must have their dependencies traced and their files attached. Runnable models are listed in reverse
    topological order (consumers first).
    """
    node = struct("ancestors", "model_id", "dependencies")
    runnable = (
        models.filter(is_runnable())
        .groupBy("registry_id")
        .agg(sort_array(collect_list(node), asc=False).alias("runnable"))
    )
    return (
        parsed_registries.select("registry_id", "producers", "applications")
        .join(runnable, "registry_id", "left")
        .withColumn("runnable", coalesce("runnable", array()))
    )


def is_runnable() -> Column:
    """Return whether a model is loadable and not part of a dependency cycle."""
    return col("loadable") & ~col("on_cycle")


def plan_requests(requests: DataFrame) -> DataFrame:
    """Add ``outputs`` and ``run_models`` to requests outer-joined with the result of :func:`build_serving_graphs`.

    ``outputs`` holds each distinct requested name with its producer and the model ids ``reached`` from it. Traversal
    stops at a model that is offline or not runnable, so dependencies needed only by that model are excluded.
    """

    def add_dependencies(reached: Column, node: Column) -> Column:
        is_reached = array_contains(reached, node["model_id"])
        return when(is_reached, array_union(reached, node["dependencies"])).otherwise(
            reached
        )

    def resolve(name: Column) -> Column:
        producer = col("producers")[name]
        reached = aggregate(
            "available",
            array_compact(array(producer)).cast("array<string>"),
            add_dependencies,
        )
        return struct(
            name.alias("output_name"),
            producer.alias("model_id"),
            reached.alias("reached"),
        )

    def is_online(node: Column) -> Column:
        return ~array_contains("offline_models", node["model_id"]).eqNullSafe(True)

    online = with_columns_once(
        requests, available=coalesce(F.filter("runnable", is_online), array())
    )
    planned = with_columns_once(
        online, outputs=transform(array_distinct(array_compact("wanted")), resolve)
    )
    return planned.withColumn(
        "run_models", array_intersect("available.model_id", reachable_model_ids())
    ).drop("available")


def reachable_model_ids() -> Column:
    """Return the model ids reachable from any output of a planned request."""
    return array_distinct(flatten("outputs.reached"))


def output_plans(requests: DataFrame, graphs: DataFrame) -> DataFrame:
    """Return the producer, the models to run and the required but unavailable models per request and output."""
    buckets = BucketAssignment(requests.groupBy("registry_id").count())
    planned = plan_requests(buckets.join(requests, graphs, lot=F.hash("request_id")))
    return planned.select("request_id", "run_models", inline("outputs")).select(
        "request_id",
        "output_name",
        "model_id",
        sort_array(array_intersect("reached", "run_models")).alias("run_models"),
        sort_array(array_except("reached", "run_models")).alias("unavailable_models"),
    )
