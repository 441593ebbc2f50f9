"""Model serving queries: predictions, input fallbacks and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import answers, explanations, planning, scoring
from wattloom.operators.feed_features import with_features_from_feed
from wattloom.operators.lineage import trace_dependencies
from wattloom.operators.model_catalog import attach_model_files
from wattloom.plans import serving
from wattloom.runtime import new_scratch_path
from wattloom.sources.registries import parse_registries
from wattloom.sources.tables import read_table, read_tables
from wattloom.vocabulary import REQUEST_FEATURES

OUTAGE_TEST_MISSING_OUTPUT = "predicted_occupancy"
OUTAGE_TEST_OUTPUTS = ["predicted_energy", "hvac_setpoint", "predicted_comfort_index"]
WIDE_MODEL_INPUT_THRESHOLD = 11

_MODEL_TABLES = ("registries", "model_files", "fallback_defaults")
_INPUT_COLUMNS = ("request_id", "model_id", "input_pos", "input_name", "input_value")


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of models to run for each requested output, and any unavailable dependencies."""
    requests, registries, files = read_tables(
        spark, data_dir, "prediction_requests", "registries", "model_files"
    )
    parsed = parse_registries(registries)
    return planning.output_plans(
        requests,
        planning.build_serving_graphs(
            parsed, attach_model_files(trace_dependencies(parsed), files)
        ),
    )


def fill_missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-known or default fallback for each sensor value missing from a request."""
    return answers.missing_sensor_values(
        *read_tables(spark, data_dir, "prediction_requests", "fallback_defaults")
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, prediction and fallbacks of every model reachable from each request."""
    inputs = read_tables(spark, data_dir, "prediction_requests", *_MODEL_TABLES)
    return serving.answer_requests(*inputs, new_scratch_path(spark, "answers"))[
        "predictions"
    ]


def request_features_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time site features for each request, avoiding look-ahead bias in training and audits."""
    request_features = with_features_from_feed(
        *read_tables(spark, data_dir, "prediction_requests", "readings")
    )
    return request_features.select("request_id", "feature_date", *REQUEST_FEATURES)


def answer_requests_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested output from the live feed as of request time, ignoring the request's sensor values."""
    inputs = read_tables(
        spark, data_dir, "prediction_requests", "readings", *_MODEL_TABLES
    )
    return serving.answer_from_feed(*inputs, new_scratch_path(spark, "answers"))[
        "answers"
    ].drop("request_fallbacks")


def score_formula_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, prediction and fallbacks of each request's reachable comfort and air quality formulas."""
    inputs = read_tables(spark, data_dir, "prediction_requests", "fallback_defaults")
    return serving.answer_with_formulas(*inputs, new_scratch_path(spark, "answers"))[
        "predictions"
    ]


def explain_formula_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's Shapley value and rank per formula prediction, using the mean input as the baseline."""
    inputs = read_tables(spark, data_dir, "prediction_requests", "fallback_defaults")
    return serving.explain_formulas(*inputs, new_scratch_path(spark, "explanations"))[
        "explanations"
    ]


def score_mixed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request's reachable models, replacing the shared surrogate forests with their exact formulas."""
    inputs = read_tables(spark, data_dir, "prediction_requests", *_MODEL_TABLES)
    return serving.answer_with_mixed_models(
        *inputs, new_scratch_path(spark, "answers")
    )["predictions"]


def explain_mixed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's Shapley value and rank per prediction, on a common scale for forests and formulas."""
    inputs = read_tables(spark, data_dir, "prediction_requests", *_MODEL_TABLES)
    return serving.explain_mixed_models(
        *inputs, new_scratch_path(spark, "explanations")
    )["explanations"]


def format_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for each requested output, with display text formatted in its unit."""
    return answers.format_outputs(
        scoring.score_requests(*_load_requests_and_cascades(spark, data_dir)).rows
    )


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every declared application for each request and report whether each output is fully reliable."""
    return answers.serve_applications(*_load_requests_and_cascades(spark, data_dir))


def degradation_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an occupancy model outage and report its impact on energy, setpoint and comfort predictions."""
    return answers.degradation_drill(
        *_load_requests_and_cascades(spark, data_dir),
        OUTAGE_TEST_MISSING_OUTPUT,
        OUTAGE_TEST_OUTPUTS,
    )


def request_fallback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input imputed during serving, with its source, fallback value and fallback type."""
    return answers.fallback_log(_scores(spark, data_dir))


def fallback_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fallbacks per site, model and input to identify failing sensors and models."""
    requests, cascades = _load_requests_and_cascades(spark, data_dir)
    return answers.fallback_totals(
        scoring.score_requests(requests, cascades, with_inputs=True).rows, cascades
    )


def backfill_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for all of each site's stored models over its full daily history."""
    inputs = read_tables(spark, data_dir, "site_days", *_MODEL_TABLES)
    return serving.backfill_predictions(*inputs, new_scratch_path(spark, "backfill"))[
        "predictions"
    ]


def readings_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily predictions for every output directly from the live feed."""
    inputs = read_tables(spark, data_dir, "readings", *_MODEL_TABLES)
    return serving.predict_from_readings(
        *inputs, new_scratch_path(spark, "predictions")
    )["predictions"]


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing inputs for every prediction in each request's cascade."""
    attributions = explanations.explain_path_dependent(_scores(spark, data_dir))
    return explanations.top_inputs(attributions, serving.TOP_INPUTS).drop("registry_id")


def explanation_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored explanations for all requests as sentences with units."""
    inputs = read_tables(spark, data_dir, "prediction_requests", *_MODEL_TABLES)
    request_explanations = serving.explain_requests(
        *inputs, new_scratch_path(spark, "explanations")
    )["explanations"]
    return request_explanations.select("request_id", "model_id", "place", "sentence")


def model_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's global feature importance across all served predictions."""
    return explanations.input_importance(
        explanations.explain_path_dependent(_scores(spark, data_dir))
    )


def baseline_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for every served prediction, using the model's mean input as the baseline."""
    attributions = explanations.explain_against_background(_scores(spark, data_dir))
    return explanations.explode_contributions(attributions).select(
        *_INPUT_COLUMNS, "background", "contribution"
    )


def wide_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for models with too many inputs to enumerate every coalition.

    The per-leaf algorithm never enumerates coalitions, so the values are exact and need no sampling.
    """
    attributions = explanations.explain_against_background(
        _scores(spark, data_dir), WIDE_MODEL_INPUT_THRESHOLD
    )
    return explanations.explode_contributions(attributions).select(
        *_INPUT_COLUMNS, "contribution"
    )


def _load_requests_and_cascades(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, scoring.Cascades]:
    cascades = scoring.load_cascades(*read_tables(spark, data_dir, *_MODEL_TABLES))
    return read_table(spark, data_dir, "prediction_requests"), cascades


def _scores(spark: SparkSession, data_dir: str) -> scoring.Scores:
    return scoring.score_requests(
        *_load_requests_and_cascades(spark, data_dir), with_inputs=True
    )
