"""Compare every query that has a SQL equivalent with the result from DuckDB."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.comparing import assert_same_rows, run_sql

QUERIES, SQL = {}, {}
for topic in "ingest", "twin", "daily", "cleaning", "features", "serving", "streams":
    statements = vars(import_module(f"wattloom.queries.{topic}_sql"))
    for query_name, query in vars(import_module(f"wattloom.queries.{topic}")).items():
        if (
            callable(query)
            and not query_name.startswith("_")
            and query_name.upper() in statements
        ):
            QUERIES[query_name], SQL[query_name] = query, statements[query_name.upper()]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(results, data_dir, name):
    expected = run_sql(data_dir, SQL[name])
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize(
    "name",
    [
        "entity_state_history",
        "fill_missing_inputs",
        "files_to_daily_dataset",
        "stream_change_notifications",
        "request_features_from_feed",
        "score_formula_models",
    ],
)
def test_slicing_hot_keys_preserves_results(spark, odd_dir, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), run_sql(odd_dir, SQL[name]))
