"""Tests that empty input produces empty output, including in jobs that count, split, iterate or stream."""

from __future__ import annotations

import pytest

from tests import odd_tables
from tests.comparing import assert_same_rows
from wattloom.queries import cleaning, daily, ingest, serving, streams


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write_all_tables(data_dir, empty=True)
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        ingest.replay_order,
        daily.refresh_daily_dataset,
        daily.daily_rebuild_changes,
        cleaning.remove_outlier_days,
        streams.stream_bucket_means,
        streams.reconcile_closed_days,
        serving.explain_predictions,
        serving.score_mixed_models,
        streams.export_notifications,
        streams.stream_series_files,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_profile_of_empty_input_has_total_row(spark, empty_dir):
    assert_same_rows(
        ingest.reading_profile(spark, empty_dir),
        [("total", None, None, 0, 0, None, None)],
    )
