"""Views of scored requests by model, output and application, plus reports on fallback usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_keys,
    posexplode,
    struct,
    when,
)

from wattloom.functions.display import display_text
from wattloom.kernels.cascade import DEFAULT, LAST_KNOWN, LIVE
from wattloom.operators.buckets import BUCKET
from wattloom.operators.model_catalog import default_value, normalize_default_names
from wattloom.operators.ordering import forward_fill, slice_groups
from wattloom.operators.planning import reachable_model_ids
from wattloom.operators.scoring import (
    EVENT_TIME_ORDER,
    HISTORY_KEY,
    Cascades,
    Scores,
    score_requests,
)
from wattloom.runtime import prepare_lookup_table
from wattloom.sources.registries import MODEL_KEY
from wattloom.vocabulary import REQUEST_FEATURES

INPUT_KEY = [*MODEL_KEY, "input_pos"]


def run_result_columns() -> list[Column]:
    """Return ``status``, ``prediction`` and ``fallbacks`` columns by looking up the row's ``model_id`` in ``runs``."""
    run = _get_run(col("model_id"))
    status = (
        when(run.isNull(), "unavailable")
        .when(run["fallbacks"] > 0, "degraded")
        .otherwise("complete")
    )
    return [
        status.alias("status"),
        run["prediction"].alias("prediction"),
        coalesce(run["fallbacks"], lit(0)).alias("fallbacks"),
    ]


def results_by_model(scored_df: DataFrame) -> DataFrame:
    """Return one row per request and reachable model, including models that could not run."""
    return scored_df.withColumn("model_id", explode(reachable_model_ids())).select(
        "request_id", "model_id", *run_result_columns()
    )


def results_by_output(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per request and requested output that has a producer, with the request's total fallback count."""
    outputs_df = scored_df.select(
        "*",
        _count_fallbacks(map_keys("runs")).alias("request_fallbacks"),
        inline("outputs"),
    )
    status, prediction, _ = run_result_columns()
    return outputs_df.filter(col("model_id").isNotNull()).select(
        "request_id",
        "output_name",
        *extra_cols,
        prediction,
        status,
        "request_fallbacks",
    )


def format_outputs(scored_df: DataFrame) -> DataFrame:
    """Return each output that has a prediction, with human-readable display text."""
    text = display_text(col("output_name"), col("prediction")).alias("display_text")
    return (
        results_by_output(scored_df)
        .dropna(subset="prediction")
        .select("request_id", "output_name", "prediction", text)
    )


def unproduced_outputs(scored_df: DataFrame) -> DataFrame:
    """Count requests per registry for each output that none of the registry's models produces."""
    return (
        scored_df.select("registry_id", inline("outputs"))
        .filter(col("model_id").isNull())
        .groupBy("registry_id", "output_name")
        .agg(count("*").alias("requests"))
    )


def explode_run_inputs(scored_df: DataFrame) -> DataFrame:
    """Return one row per run and input, with ``input_pos``, ``input_value`` and ``fallback_type`` (null if live)."""
    runs_df = scored_df.select("*", explode("runs").alias("model_id", "run")).drop(
        "runs"
    )
    origin = col("origin")
    return runs_df.select(
        "*", posexplode("run.input_origins").alias("input_pos", "origin")
    ).withColumns(
        {
            "input_value": col("run.input_values")[col("input_pos")],
            "fallback_type": when(origin != LIVE, _fallback_type(origin == LAST_KNOWN)),
        }
    )


def fallback_log(scores: Scores) -> DataFrame:
    """Return every input that used a fallback, with its declared source and the fallback value and type.

    Rows scored by forests include the bucket in the join key, so a high-volume registry does not become a hot key.
    """
    fallbacks_df = explode_run_inputs(scores.rows).filter(col("origin") != LIVE)
    declared_df = _declared_inputs(scores.models)
    if scores.buckets:
        joined_df = fallbacks_df.join(
            scores.buckets.copy(declared_df), [BUCKET, *INPUT_KEY]
        )
    else:
        joined_df = fallbacks_df.join(prepare_lookup_table(declared_df), INPUT_KEY)
    return joined_df.select(
        "request_id",
        *INPUT_KEY,
        "input_name",
        "input_source",
        col("input_value").alias("fallback_value"),
        "fallback_type",
    )


def fallback_totals(scored_df: DataFrame, cascades: Cascades) -> DataFrame:
    """Count runs and fallbacks by type per site, model and input, omitting inputs that never used a fallback."""
    totals_df = (
        explode_run_inputs(scored_df)
        .groupBy("site_id", *INPUT_KEY)
        .agg(
            count("*").alias("runs"),
            count_if(col("origin") == LAST_KNOWN).alias("last_known"),
            count_if(col("origin") == DEFAULT).alias("defaulted"),
        )
        .filter(col("last_known") + col("defaulted") > 0)
    )
    return totals_df.join(_declared_inputs(cascades.models), INPUT_KEY).select(
        "site_id",
        *INPUT_KEY,
        "input_name",
        "input_source",
        "runs",
        "last_known",
        "defaulted",
    )


def missing_sensor_values(requests_df: DataFrame, defaults_df: DataFrame) -> DataFrame:
    """Return the fallback for each sensor value missing from a request, and the request it came from, if any."""
    order_cols = list(EVENT_TIME_ORDER)
    observations = {
        f"latest_{name}": when(
            col(name).isNotNull(), struct(col(name).alias("value"), "request_id")
        )
        for name in REQUEST_FEATURES
    }
    history_df = slice_groups(
        requests_df.select(*HISTORY_KEY, *order_cols, *REQUEST_FEATURES),
        HISTORY_KEY,
        order_cols,
    )
    latest_cols = [col(f"latest_{name}").alias(name) for name in REQUEST_FEATURES]
    return (
        forward_fill(history_df, HISTORY_KEY, order_cols, observations)
        .unpivot("request_id", latest_cols, "feature_name", "latest")
        .filter(~col("latest.request_id").eqNullSafe(col("request_id")))
        .join(normalize_default_names(defaults_df), "feature_name", "left")
        .select(
            "request_id",
            "feature_name",
            coalesce("latest.value", default_value()).alias("fallback_value"),
            _fallback_type(col("latest").isNotNull()),
            col("latest.request_id").alias("from_request_id"),
        )
    )


def serve_applications(requests_df: DataFrame, cascades: Cascades) -> DataFrame:
    """Score each application's required outputs for every request. Any upstream fallback marks an output degraded."""
    required_outputs = coalesce(flatten("applications.required_outputs"), array())
    scored_df = score_requests(
        requests_df,
        cascades,
        overrides={"wanted": required_outputs},
        keep=("applications",),
    ).rows
    producer_run = _get_run(col("model_id"))
    status = (
        when(col("model_id").isNull(), "unknown")
        .when(producer_run.isNull(), "unavailable")
        .when(_count_fallbacks(col("reached")) > 0, "degraded")
        .otherwise("complete")
    )
    consumers = F.filter(
        "applications",
        lambda app: array_contains(app["required_outputs"], col("output_name")),
    )
    return scored_df.select("*", inline("outputs")).select(
        "request_id",
        explode(consumers["application_id"]).alias("application_id"),
        "output_name",
        producer_run["prediction"].alias("prediction"),
        status.alias("status"),
    )


def degradation_drill(
    requests_df: DataFrame, cascades: Cascades, offline_output: str, outputs: list[str]
) -> DataFrame:
    """Compare the values and fallback counts of ``outputs`` with and without the producer of ``offline_output``.

    Both scenarios are cold starts: no other model is offline, and missing inputs use their defaults.
    """
    scenarios_df = requests_df.withColumn("is_degraded", explode(lit([False, True])))
    offline_models = when(col("is_degraded"), array(col("producers")[offline_output]))
    overrides = {"wanted": lit(outputs), "offline_models": offline_models}
    scored_df = score_requests(
        scenarios_df, cascades, order=None, overrides=overrides, keep=("is_degraded",)
    ).rows
    metrics = {
        "value": _get_run(col("model_id"))["prediction"],
        "fallbacks": _count_fallbacks(col("reached")),
    }
    pivot_aggs = [
        F.max(when(col("is_degraded") == (scenario == "degraded"), col(metric))).alias(
            f"{scenario}_{metric}"
        )
        for metric in metrics
        for scenario in ("normal", "degraded")
    ]
    return (
        scored_df.select("*", inline("outputs"))
        .filter(col("model_id").isNotNull())
        .withColumns(metrics)
        .groupBy("request_id", "output_name")
        .agg(*pivot_aggs)
    )


def _get_run(model_id: Column) -> Column:
    return col("runs")[model_id]


def _count_fallbacks(model_ids: Column) -> Column:
    return aggregate(
        model_ids,
        lit(0),
        lambda total, id_: total + coalesce(_get_run(id_)["fallbacks"], lit(0)),
    )


def _fallback_type(is_last_known: Column) -> Column:
    return when(is_last_known, "last-known").otherwise("default").alias("fallback_type")


def _declared_inputs(models_df: DataFrame) -> DataFrame:
    return models_df.select(*MODEL_KEY, inline("inputs")).select(
        *INPUT_KEY, "input_name", "input_source"
    )
