"""Compare registry and model queries with the brute-force reference implementation."""

from __future__ import annotations

from functools import cache

import pytest

from tests.brute_force import BruteForceReference
from tests.comparing import assert_same_rows, to_records, run_sql
from wattloom.queries import registry, serving, streams
from wattloom.queries.daily_sql import REFRESH_DAILY_DATASET
from wattloom.queries.features_sql import NOISE_FREE_FEATURES
from wattloom.queries.serving_sql import REQUEST_FEATURES_FROM_FEED
from wattloom.vocabulary import REQUEST_FEATURES

QUERIES = {
    name: query
    for module in (
        registry,
        serving,
        streams,
    )
    for name, query in vars(module).items()
    if callable(query)
    and not name.startswith("_")
    and name in vars(BruteForceReference)
}

SHARDED_QUERIES = [
    "plan_requests",
    "score_requests",
    "score_applications",
    "degradation_drill",
    "baseline_attributions",
    "backfill_daily_predictions",
    "stream_score_requests",
]

cached_reference = cache(BruteForceReference)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_brute_force(results, data_dir, name):
    expected = list(getattr(cached_reference(data_dir), name)())
    assert expected
    assert_same_rows(results[name].result(), expected)


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("name", SHARDED_QUERIES)
def test_sharding_registries_and_slicing_histories_preserves_results(
    spark, odd_dir, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_dir), list(getattr(cached_reference(odd_dir), name)())
    )


def test_live_feed_predictions_match_brute_force(spark, data_dir):
    reference = BruteForceReference(data_dir)
    reference.days = to_records(
        run_sql(
            data_dir,
            f"WITH site_days AS ({REFRESH_DAILY_DATASET}) {NOISE_FREE_FEATURES} ORDER BY obs_date",
        )
    )
    assert_same_rows(
        serving.readings_to_predictions(spark, data_dir),
        list(reference.daily_outputs()),
    )


def test_requests_use_point_in_time_features_from_feed(spark, odd_dir):
    reference = BruteForceReference(odd_dir)
    features = {
        row["request_id"]: row
        for row in to_records(run_sql(odd_dir, REQUEST_FEATURES_FROM_FEED))
    }
    reference.requests = [
        request | features[request["request_id"]] for request in reference.requests
    ]
    expected = []
    for answer in reference.answers:
        row, missing_count = answer.row, sum(
            answer.row[name] is None for name in REQUEST_FEATURES
        )
        for name in answer.wanted & set(answer.registry.producers):
            status, prediction, _ = answer.outcome(answer.registry.producers[name])
            expected.append(
                (
                    row["request_id"],
                    name,
                    row["feature_date"],
                    missing_count,
                    prediction,
                    status,
                )
            )
    assert_same_rows(serving.answer_requests_from_feed(spark, odd_dir), expected)
