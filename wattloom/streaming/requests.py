"""Streaming job that scores incoming prediction requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
)

from wattloom.operators import answers, scoring
from wattloom.operators.scoring import ARRIVAL_ORDER, HISTORY_KEY
from wattloom.runtime import checkpoint
from wattloom.sources.batch_tables import AppendTable, UpsertTable, by_site
from wattloom.streaming.job import (
    StreamJob,
    build_dedup_handler,
    build_foreach_batch_job,
)
from wattloom.streaming.progress import ACCEPTED, SKIPPED, OutcomeCounts, tally

_STATE_KEY = [*HISTORY_KEY, "is_prediction", "name"]


def serve_requests(
    prediction_requests: DataFrame,
    registries: DataFrame,
    model_files: DataFrame,
    fallback_defaults: DataFrame,
    output: str,
) -> StreamJob:
    """Deduplicate and score incoming requests, appending the results to ``answers``.

    Each batch is scored in request ID order. An out-of-order request sees the state from all earlier arrivals.
    Sensor values and predictions are stored in the ``last_known`` table, so they persist across batches and restarts.
    The progress log counts requests with no requested outputs as skipped.
    """
    spark = prediction_requests.sparkSession
    features = scoring.request_features(prediction_requests)
    loaded_cascades = scoring.load_cascades(
        registries, model_files, fallback_defaults, features
    )
    cascades = replace(loaded_cascades, graphs=checkpoint(loaded_cascades.graphs))
    state_table = UpsertTable(spark, f"{output}/last_known", _STATE_KEY, by_site(spark))
    answers_table = AppendTable(spark, f"{output}/answers")

    def score_batch(requests_df: DataFrame, batch_id: int) -> None:
        previous_state_df = None
        if state_table.exists(before=batch_id):
            _, stored_df = state_table.look_up(
                requests_df.select(HISTORY_KEY).distinct(), batch_id, by=HISTORY_KEY
            )
            previous_state_df = _aggregate_to_maps(stored_df)
        scored_df = checkpoint(
            scoring.score_requests(
                requests_df, cascades, order=ARRIVAL_ORDER, memory=previous_state_df
            ).rows
        )
        answers_table.write(answers.results_by_output(scored_df), batch_id)
        state_table.upsert(
            _get_latest_values(requests_df, features, scored_df), batch_id
        )

    dedup_handler = build_dedup_handler(
        spark, "request_id", "requested_at", output, score_batch
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> OutcomeCounts:
        dedup_handler(batch_df, batch_id)
        return tally(
            batch_df, when(array_size("wanted") > 0, ACCEPTED).otherwise(SKIPPED)
        )

    return build_foreach_batch_job(
        prediction_requests, output, process_batch, answers_table.read
    )


def _get_latest_values(
    requests_df: DataFrame, features: tuple[str, ...], scored_df: DataFrame
) -> DataFrame:
    request_keys = [*HISTORY_KEY, "request_id"]
    sensor_values_df = requests_df.unpivot(
        request_keys, list(features), "name", "value"
    ).dropna(subset="value")
    runs_df = scored_df.select(*request_keys, explode("runs").alias("name", "run"))
    return (
        sensor_values_df.withColumn("is_prediction", lit(False))
        .union(runs_df.select(*request_keys, "name", "run.prediction", lit(True)))
        .groupBy(_STATE_KEY)
        .agg(max_by("value", "request_id").alias("value"))
    )


def _aggregate_to_maps(values_df: DataFrame) -> DataFrame:
    entry = struct("name", "value")
    is_prediction = col("is_prediction")
    return values_df.groupBy(HISTORY_KEY).agg(
        map_from_entries(collect_list(when(~is_prediction, entry))).alias(
            "known_features"
        ),
        map_from_entries(collect_list(when(is_prediction, entry))).alias(
            "known_predictions"
        ),
    )
