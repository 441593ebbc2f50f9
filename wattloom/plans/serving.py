"""Jobs that score requests, the daily history and the live feed with stored forests and formulas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from wattloom.operators import (
    answers,
    daily,
    evaluation,
    explanations,
    formula_scoring,
    scoring,
)
from wattloom.operators.coalitions import attribute_formulas
from wattloom.operators.feed_features import with_features_from_feed
from wattloom.plans.daily import daily_metrics, write_discovered_days
from wattloom.plans.output import JobOutput
from wattloom.runtime import checkpoint, run_concurrently
from wattloom.sources.registries import MODEL_KEY, comfort_formulas, parse_registries

TOP_INPUTS = 3
# The built-in formulas for these outputs only pass a sensor value through, so they never replace a forest.
MEASURED_OUTPUTS = (
    "predicted_occupancy",
    "predicted_temperature",
    "predicted_humidity",
)

# The scores for a set of requests, and the cascades that produced them.
_ServingResult = tuple[
    scoring.Scores, scoring.Cascades | formula_scoring.FormulaCascade
]


def answer_requests(
    prediction_requests: DataFrame,
    registries: DataFrame,
    model_files: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
) -> JobOutput:
    """Score each request with the stored models it requires.

    Writes ``predictions``, the ``fallbacks`` used, ``unloadable_models`` and ``unproduced_outputs``
    (requested outputs that no model produces).
    """
    out = JobOutput(
        output, prediction_requests, registries, model_files, fallback_defaults
    )
    features = scoring.request_features(prediction_requests)
    cascades = scoring.load_cascades(
        registries, model_files, fallback_defaults, features
    )
    return _write_answers(
        out,
        (
            scoring.score_requests(prediction_requests, cascades, with_inputs=True),
            cascades,
        ),
    )


def answer_from_feed(
    prediction_requests: DataFrame,
    readings: DataFrame,
    registries: DataFrame,
    model_files: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
) -> JobOutput:
    """Score requests that have no sensor values, using point-in-time features from their site's readings.

    Writes each request's ``features``, and the ``answers`` for its requested outputs along with the feature date.
    """
    out = JobOutput(
        output,
        prediction_requests,
        readings,
        registries,
        model_files,
        fallback_defaults,
    )
    setup_tasks = [
        lambda: out.write(
            "features",
            with_features_from_feed(prediction_requests, readings),
            requests=count("*"),
        ),
        lambda: scoring.load_cascades(registries, model_files, fallback_defaults),
    ]
    enriched_requests, cascades = run_concurrently(readings.sparkSession, setup_tasks)
    provenance_columns = ("feature_date", "missing_features")
    scored = scoring.score_requests(
        enriched_requests, cascades, keep=provenance_columns
    ).rows
    out.write(
        "answers",
        answers.results_by_output(scored, *provenance_columns),
        **_status_counts(),
    )
    return out


def answer_with_formulas(
    prediction_requests: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
    formula_registry: DataFrame | None = None,
) -> JobOutput:
    """Score each request with one formula registry, by default the built-in comfort and air quality formulas.

    Writes ``predictions``, the ``fallbacks`` used, ``unloadable_models`` and ``unproduced_outputs``
    (requested outputs that no model produces).
    """
    out = JobOutput(output, prediction_requests, fallback_defaults, formula_registry)
    return _write_answers(
        out, _serve_formulas(prediction_requests, fallback_defaults, formula_registry)
    )


def explain_formulas(
    prediction_requests: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
    formula_registry: DataFrame | None = None,
) -> JobOutput:
    """Write ``explanations`` for every formula in each request's chain, ranking all inputs by contribution."""
    out = JobOutput(output, prediction_requests, fallback_defaults, formula_registry)
    return _write_explanations(
        out, _serve_formulas(prediction_requests, fallback_defaults, formula_registry)
    )


def answer_with_mixed_models(
    prediction_requests: DataFrame,
    registries: DataFrame,
    model_files: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
    formula_registry: DataFrame | None = None,
) -> JobOutput:
    """Score all requests, running each shared registry as one cascade of forests and formulas.

    A shared model uses a formula if it defines one, or if ``formula_registry`` has one for its output whose inputs
    the model declares. The defaults are the built-in CO2, lighting, comfort, setpoint and air quality formulas, which
    a forest can only approximate. Site-specific registries use their forests. Writes the same tables as
    :func:`answer_requests`.
    """
    inputs = (
        prediction_requests,
        registries,
        model_files,
        fallback_defaults,
        formula_registry,
    )
    return _write_answers(JobOutput(output, *inputs), *_serve_mixed(*inputs))


def explain_mixed_models(
    prediction_requests: DataFrame,
    registries: DataFrame,
    model_files: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
    formula_registry: DataFrame | None = None,
) -> JobOutput:
    """Write ``explanations`` for the forests and formulas in mixed cascades, using their mean input as the baseline."""
    inputs = (
        prediction_requests,
        registries,
        model_files,
        fallback_defaults,
        formula_registry,
    )
    return _write_explanations(JobOutput(output, *inputs), *_serve_mixed(*inputs))


def explain_requests(
    prediction_requests: DataFrame,
    registries: DataFrame,
    model_files: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
    top: int = TOP_INPUTS,
) -> JobOutput:
    """Write ``explanations`` with the top contributing inputs for every model in each request's chain."""
    out = JobOutput(
        output, prediction_requests, registries, model_files, fallback_defaults
    )
    features = scoring.request_features(prediction_requests)
    cascades = scoring.load_cascades(
        registries, model_files, fallback_defaults, features
    )
    scores = scoring.score_requests(prediction_requests, cascades, with_inputs=True)
    top_attributions = explanations.top_inputs(
        explanations.explain_path_dependent(scores), top, worded=True
    )
    out.write(
        "explanations", top_attributions, explained_runs=count_if(col("place") == 1)
    )
    return out


def backfill_predictions(
    site_days: DataFrame,
    registries: DataFrame,
    model_files: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
    keep_inputs: bool = False,
) -> JobOutput:
    """Backfill ``predictions`` over each site's daily history using its site-specific models.

    The daily table may be wide or sparse, and models may read any of its columns. ``keep_inputs`` also writes the
    ``inputs`` of every run, and the subset that used a fallback as ``fallbacks``.
    """
    out = JobOutput(output, site_days, registries, model_files, fallback_defaults)
    parsed = parse_registries(registries)
    scored = evaluation.scored_days(
        site_days, parsed, model_files, fallback_defaults, with_inputs=keep_inputs
    )
    if keep_inputs:
        scored = checkpoint(scored)
        inputs = out.write("inputs", evaluation.daily_model_inputs(scored, parsed))
        out.write(
            "fallbacks", inputs.dropna(subset="fallback_type"), fallbacks=count("*")
        )
    out.write(
        "predictions", evaluation.daily_model_predictions(scored), **_status_counts()
    )
    return out


def predict_from_readings(
    readings: DataFrame,
    registries: DataFrame,
    model_files: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
    discover_columns: bool = False,
) -> JobOutput:
    """Aggregate the live feed into the ``daily`` table and write ``predictions`` for every output and day.

    With ``discover_columns``, the table is sparse and models may read any device or room column of their site.
    """
    out = JobOutput(output, readings, registries, model_files, fallback_defaults)
    parsed = parse_registries(registries)
    totals = daily.feed_totals(readings)
    if discover_columns:
        daily_df = write_discovered_days(out, checkpoint(totals), all_sites=True)
    else:
        wide_df = daily.pivot_daily_totals(totals).drop("has_power")
        daily_df = out.write("daily", wide_df, **daily_metrics(wide_df))
    predictions = evaluation.daily_output_predictions(
        daily_df, parsed, model_files, fallback_defaults
    )
    out.write("predictions", predictions, **_status_counts())
    return out


def _serve_formulas(
    requests: DataFrame, defaults: DataFrame, registry: DataFrame | None
) -> _ServingResult:
    registry = comfort_formulas(requests.sparkSession) if registry is None else registry
    cascade = formula_scoring.load_formulas(
        registry, defaults, scoring.request_features(requests)
    )
    return formula_scoring.score_requests(requests, cascade), cascade


def _serve_mixed(
    requests: DataFrame,
    registries: DataFrame,
    files: DataFrame,
    defaults: DataFrame,
    formulas: DataFrame | None,
) -> list[_ServingResult]:
    """Score with one compiled plan per shared registry. Site registries grow with the fleet, so keep them as data."""
    spark = requests.sparkSession
    features = scoring.request_features(requests)
    registry_id = col("registry_id")
    substitutes = formula_scoring.formulas_by_output(
        comfort_formulas(spark) if formulas is None else formulas
    )
    if formulas is None:
        substitutes = {
            output: formula
            for output, formula in substitutes.items()
            if output not in MEASURED_OUTPUTS
        }
    shared_rows = (
        parse_registries(registries.filter(isnull("site_id")))
        .select("registry_id", "readable")
        .collect()
    )
    shared_ids = [row.registry_id for row in shared_rows if row.readable]

    def score_compiled(predicate: Column) -> _ServingResult:
        cascade = formula_scoring.load_formulas(
            registries.filter(predicate),
            defaults,
            features,
            model_files=files.filter(predicate),
            substitutes=substitutes,
        )
        return (
            formula_scoring.score_requests(requests.filter(predicate), cascade),
            cascade,
        )

    def score_data_driven(predicate: Column) -> _ServingResult:
        cascades = scoring.load_cascades(
            registries.filter(predicate), files, defaults, features
        )
        return (
            scoring.score_requests(
                requests.filter(predicate), cascades, with_inputs=True
            ),
            cascades,
        )

    shared_tasks = [
        partial(score_compiled, registry_id == shared_id) for shared_id in shared_ids
    ]
    return run_concurrently(
        spark,
        [partial(score_data_driven, ~registry_id.isin(shared_ids)), *shared_tasks],
    )


def _write_explanations(out: JobOutput, *results: _ServingResult) -> JobOutput:
    def explain(
        scores: scoring.Scores,
        cascade: scoring.Cascades | formula_scoring.FormulaCascade,
    ) -> DataFrame:
        is_compiled = isinstance(cascade, formula_scoring.FormulaCascade)
        attributions = (
            attribute_formulas(scores, cascade)
            if is_compiled
            else explanations.explain_against_background(scores)
        )
        return explanations.rank_inputs(attributions).select(
            "request_id",
            "model_id",
            "input_pos",
            "input_name",
            "input_value",
            "background",
            "contribution",
            "place",
        )

    explanation_dfs = run_concurrently(
        results[0][0].rows.sparkSession,
        [partial(explain, *result) for result in results],
    )
    out.write(
        "explanations",
        _union_by_name(explanation_dfs),
        explained_runs=count_if(col("place") == 1),
    )
    return out


def _write_answers(out: JobOutput, *results: _ServingResult) -> JobOutput:
    def checkpoint_scores(scores: scoring.Scores) -> scoring.Scores:
        return replace(scores, rows=checkpoint(scores.rows))

    checkpointed = run_concurrently(
        results[0][0].rows.sparkSession,
        [partial(checkpoint_scores, scores) for scores, _ in results],
    )
    unloadable = (
        cascade.models.filter(~col("loadable")).select(*MODEL_KEY, "load_status")
        for _, cascade in results
    )
    unproduced = (answers.unproduced_outputs(scores.rows) for scores in checkpointed)
    with out.side_by_side() as write:
        write(
            "predictions",
            _union_by_name(
                answers.results_by_model(scores.rows) for scores in checkpointed
            ),
            **_status_counts(),
        )
        write(
            "fallbacks",
            _union_by_name(map(answers.fallback_log, checkpointed)),
            fallbacks=count("*"),
        )
        write(
            "unloadable_models",
            _union_by_name(unloadable),
            unloadable_models=count("*"),
        )
        write(
            "unproduced_outputs",
            _union_by_name(unproduced),
            unproduced_outputs=count("*"),
        )
    out.warn_if(
        "unloadable_models", "%d models can't be loaded; their consumers used fallbacks"
    )
    out.warn_if("unproduced_outputs", "%d wanted outputs have no model")
    return out


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _status_counts() -> dict[str, Column]:
    return {
        status: count_if(col("status") == status)
        for status in ("complete", "degraded", "unavailable")
    }
