"""Score requests or daily rows with cascades of stored models.

Spark plans each row, forward-fills sensor values and cogroups the rows with their registry's forests in evenly sized
buckets, so forests are never joined to individual rows. All levels of all cascades in a bucket are then evaluated in
one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    expr,
    inline,
    last,
    lit,
    map_keys,
    map_values,
    size,
    transform,
    unix_date,
)
from pyspark.sql.types import DataType, StructType

from wattloom.functions.dates import calendar_columns, cyclical_weekday_columns
from wattloom.kernels.cascade import PLAN_COLUMNS, run_bucket, runs_type
from wattloom.operators.buckets import BUCKET, BucketAssignment, apply_cogrouped
from wattloom.operators.daily import DAY_KEY, value_columns
from wattloom.operators.features import build_training_features
from wattloom.operators.model_catalog import attach_model_files, bind_models
from wattloom.operators.ordering import (
    POSITION,
    SLICE,
    UNSLICED_GROUP,
    SlicedRows,
    forward_fill,
    slice_groups,
    as_single_slice,
)
from wattloom.operators.own_columns import is_sparse, latest_values
from wattloom.operators.planning import (
    is_runnable,
    plan_requests,
    reachable_model_ids,
    build_serving_graphs,
)
from wattloom.runtime import (
    checkpoint,
    prepare_lookup_table,
    get_max_group_rows,
    checkpoint_with_metrics,
)
from wattloom.sources.registries import MODEL_KEY, parse_registries, sensor_names
from wattloom.vocabulary import (
    HISTORY_FEATURES,
    CUSTOM_COLUMNS,
    REQUEST_FEATURES,
    TEMPORAL_FEATURES,
    VALUE_COLUMNS,
)

# A history is the sequence of requests from one site to one registry. Values are forward-filled within a history.
HISTORY_KEY = ["site_id", "registry_id"]
EVENT_TIME_ORDER = ("requested_at", "request_id")
ARRIVAL_ORDER = ("request_id",)

DAILY_FEATURES = (*VALUE_COLUMNS, *HISTORY_FEATURES)


@dataclass(frozen=True)
class Cascades:
    """Registries prepared for scoring: one row per model in ``models`` and one per registry in ``graphs``.

    Sensor inputs are bound to the request columns named in ``features``.
    """

    models: DataFrame
    graphs: DataFrame
    features: tuple[str, ...]


@dataclass(frozen=True)
class Scores:
    """Scoring result: ``rows`` with ``runs`` keyed by model id, the ``models`` and, for forests, their ``buckets``."""

    rows: DataFrame
    models: DataFrame
    buckets: BucketAssignment | None = None


def request_features(requests: DataFrame) -> tuple[str, ...]:
    """Return the sensor feature names for the requests: the standard ones plus any site-specific device columns."""
    return tuple(dict.fromkeys([*REQUEST_FEATURES, *value_columns(requests)]))


def load_cascades(
    registries: DataFrame,
    model_files: DataFrame,
    defaults: DataFrame,
    features: tuple[str, ...] = REQUEST_FEATURES,
) -> Cascades:
    """Parse the registries, bind model inputs to the request ``features`` and attach the stored model files."""
    parsed_registries = checkpoint(parse_registries(registries))
    models = checkpoint(
        attach_model_files(
            bind_models(parsed_registries, defaults, features), model_files
        )
    )
    return Cascades(models, build_serving_graphs(parsed_registries, models), features)


def score_requests(
    requests: DataFrame,
    cascades: Cascades,
    *,
    order: tuple[str, ...] | None = EVENT_TIME_ORDER,
    overrides: dict[str, Column] | None = None,
    memory: DataFrame | None = None,
    keep: tuple[str, ...] = (),
    with_inputs: bool = False,
) -> Scores:
    """Run the models that each request needs. A scored row has the request's ids, ``outputs`` and ``runs``.

    A missing input is forward-filled from earlier requests in the same history, falling back to its default.

    :param order: columns that order the requests in a history; ``None`` disables forward filling
    :param overrides: replacement ``wanted`` or ``offline_models`` expressions, which may use serving graph columns
    :param memory: prior state per history, as the maps ``known_features`` and ``known_predictions``
    :param keep: additional request or graph columns to include in the output
    :param with_inputs: whether each run lists the value and origin of its inputs
    """
    buckets = BucketAssignment(requests.groupBy("registry_id").count())
    sliced = as_single_slice(requests)
    if order and buckets.greatest_load > get_max_group_rows(requests.sparkSession):
        sliced = slice_groups(
            requests, HISTORY_KEY, list(order), slice_rows=buckets.size
        )
    # Each history slice must stay in one shard; without forward filling, requests can be sharded independently.
    shard_key = F.hash("site_id", SLICE) if order else F.hash("request_id")
    with_graph = buckets.join(
        _with_features(sliced, cascades.features, order, memory),
        cascades.graphs,
        shard_key,
    )
    planned = plan_requests(with_graph.withColumns(overrides or {})).withColumn(
        "is_copy", lit(False)
    )

    output_cols = ["request_id", *HISTORY_KEY, BUCKET, "outputs", *keep]
    input_cols = [*output_cols, "requested_at", SLICE, "is_copy", *PLAN_COLUMNS]
    if sliced.any_cut:
        sliced_requests = checkpoint(
            planned.filter(col(SLICE) != UNSLICED_GROUP).select(
                *input_cols, POSITION, _reachable_runnable_models()
            )
        )
        replicas = buckets.deal(
            _replicate_history_rows(sliced_requests), shard_key
        ).withColumn("is_copy", lit(True))
        parts = planned.filter(col(SLICE) == UNSLICED_GROUP), sliced_requests, replicas
        planned = reduce(DataFrame.union, (part.select(input_cols) for part in parts))

    models = _select_runnable_models(cascades.models)
    history_key = [*HISTORY_KEY, SLICE] if order else []
    scored = _run(
        planned.select(input_cols),
        buckets.copy(models),
        history_key,
        list(order or ()),
        with_inputs,
    )
    return Scores(
        scored.filter(~col("is_copy")).select(*output_cols, "runs"), models, buckets
    )


def score_days(
    site_days: DataFrame,
    parsed_registries: DataFrame,
    model_files: DataFrame,
    defaults: DataFrame,
    *keep: Column,
    with_inputs: bool = False,
) -> DataFrame:
    """Score each site's days with every model in its site-specific registries, giving ``runs`` per registry and date.

    Models may read any value column, or any site-specific column of a sparse table; in that case a row carries only
    those that its registry references. Missing features are forward-filled from the site's earlier days.
    ``keep`` lists additional output columns, computed from the noise-free training features and the parsed registry.
    """
    site_registries = checkpoint(parsed_registries.filter(col("site_id").isNotNull()))
    buckets = BucketAssignment(
        site_days.groupBy("site_id")
        .count()
        .join(site_registries.select(HISTORY_KEY), "site_id")
    )
    features = tuple(dict.fromkeys([*DAILY_FEATURES, *value_columns(site_days)]))
    window = (
        Window.partitionBy("site_id")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = [last(name, ignorenulls=True).over(window) for name in features]
    # The days are already sorted by site. The merge hint stops Spark from broadcasting them based on small file sizes.
    rows = (
        build_training_features(site_days, noisy=False)
        .withColumns(_kernel_inputs(features, latest, col("obs_date")))
        .join(
            site_registries.withColumn("run_models", col("models.model_id")).hint(
                "merge"
            ),
            "site_id",
        )
    )
    if is_sparse(site_days):
        rows = _with_site_features(rows.join(latest_values(site_days), DAY_KEY))
    bucketed = buckets.deal(rows, unix_date("obs_date")).select(
        "registry_id", BUCKET, *DAY_KEY, *keep, *PLAN_COLUMNS
    )
    models = attach_model_files(
        bind_models(
            site_registries, defaults, features, any_sensor=is_sparse(site_days)
        ),
        model_files,
    )
    return _run(
        bucketed,
        buckets.copy(_select_runnable_models(models)),
        history=[],
        order=[],
        with_inputs=with_inputs,
    ).drop(BUCKET)


def _with_site_features(days: DataFrame) -> DataFrame:
    """Append the site's value for each sensor named in the row's registry to the kernel inputs."""
    values = transform(sensor_names(), lambda name: col("latest_values")[name])
    stale_flags = transform(
        sensor_names(), lambda name: col(CUSTOM_COLUMNS)[name].isNull()
    )
    site_inputs = {"features": values, "features_stale": stale_flags}
    return days.withColumns(
        {name: concat(name, site_values) for name, site_values in site_inputs.items()}
    )


def _with_features(
    requests: SlicedRows,
    features: tuple[str, ...],
    order: tuple[str, ...] | None,
    memory: DataFrame | None,
) -> DataFrame:
    """Add the kernel inputs. Sensor values come from the request, falling back to its history and then ``memory``."""
    rows, values, prior_expr = requests.rows, features, "NULL"
    if order:
        latest = {f"latest_{name}": col(name) for name in features}
        rows, values = forward_fill(requests, HISTORY_KEY, list(order), latest), list(
            latest
        )
    if memory is not None:
        prior_state = prepare_lookup_table(
            memory, entries=size("known_features") + size("known_predictions")
        )
        rows = rows.join(prior_state, HISTORY_KEY, "left")
        prior_expr = "known_predictions"
        values = [
            coalesce(value, col("known_features")[name])
            for value, name in zip(values, features)
        ]
    return rows.withColumns(
        _kernel_inputs(features, values, col("requested_at").cast("date"), prior_expr)
    )


def _select_runnable_models(models: DataFrame) -> DataFrame:
    required_cols = [
        "ancestors",
        "inputs",
        "output_unit",
        "trees",
        "centers",
        "spreads",
    ]
    return models.filter(is_runnable()).select(*MODEL_KEY, *required_cols)


def _kernel_inputs(
    feature_names: Sequence[str],
    values: Sequence[Column | str],
    date: Column,
    prior_expr: str = "NULL",
) -> dict[str, Column]:
    """Build the kernel input columns: filled feature values, their staleness flags and prior predictions."""
    date_features = calendar_columns(date) | cyclical_weekday_columns(date)
    temporal = array(*(date_features[name] for name in TEMPORAL_FEATURES))
    stale_flags = [f"`{name}` IS NULL" for name in feature_names] + ["false"] * len(
        TEMPORAL_FEATURES
    )
    predictions = expr(f"CAST({prior_expr} AS map<string, double>)")
    return {
        "features": concat(array(*values), temporal),
        "features_stale": expr(f"array({', '.join(stale_flags)})"),
        "earlier_models": map_keys(predictions),
        "earlier_predictions": map_values(predictions),
    }


def _run(
    rows: DataFrame,
    models: DataFrame,
    history: list[str],
    order: list[str],
    with_inputs: bool,
) -> DataFrame:
    schema = StructType(
        [field for field in rows.schema if field.name not in PLAN_COLUMNS]
    )
    schema.add("runs", DataType.fromDDL(runs_type(with_inputs)))
    return apply_cogrouped(
        rows,
        models,
        BUCKET,
        lambda bucket, bucket_models: run_bucket(
            bucket, bucket_models, history, order, with_inputs
        ),
        schema,
    )


def _reachable_runnable_models() -> Column:
    """Return the runnable models reachable from a request. Any that are missing from ``run_models`` were offline."""
    return F.filter(
        "runnable",
        lambda model: array_contains(reachable_model_ids(), model["model_id"]),
    ).alias("uses")


def _replicate_history_rows(sliced_requests: DataFrame) -> DataFrame:
    """Replicate the earlier requests that each slice of a long history needs to be scored independently.

    When an upstream model is offline, a request falls back to that model's prediction from the last request in which
    it ran. If that source request is in an earlier slice, it is copied into the dependent slice and scored again.
    The source may have fallbacks of its own, but only for models further upstream, so a slice needs only a few copies.
    """
    ran = array_contains("run_models", col("model_id")).alias("ran")
    model_usage = sliced_requests.select("*", inline("uses")).select(
        *HISTORY_KEY, SLICE, POSITION, "request_id", "model_id", "ancestors", ran
    )
    last_run = {
        "lender_id": expr("if(ran, request_id, NULL)"),
        "lender_slice": expr(f"if(ran, {SLICE}, NULL)"),
    }
    fallbacks = checkpoint(
        forward_fill(
            SlicedRows(model_usage, any_cut=True),
            [*HISTORY_KEY, "model_id"],
            [POSITION],
            last_run,
        )
        .filter("NOT ran AND lender_id IS NOT NULL")
        .select("request_id", SLICE, "ancestors", *last_run)
    )
    source_batches = []
    unresolved = fallbacks.filter(col("lender_slice") != col(SLICE))
    while True:
        sources = unresolved.selectExpr(
            SLICE, "lender_id AS request_id", "ancestors AS needed_for"
        ).distinct()
        sources, count = checkpoint_with_metrics(sources, F.count("*"))
        source_batches.append(sources)
        if not count:
            break
        unresolved = sources.join(fallbacks.drop(SLICE), "request_id").filter(
            "ancestors < needed_for"
        )
    return sliced_requests.drop(SLICE).join(
        reduce(DataFrame.union, source_batches).select(SLICE, "request_id").distinct(),
        "request_id",
    )
