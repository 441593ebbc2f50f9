"""Test that hand-edited registries parse identically regardless of Spark session config."""

from __future__ import annotations

import json

import pytest

from tests.comparing import assert_same_rows, changed_settings
from tests.odd_tables import model_node
from wattloom.sources.registries import parse_registries

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@pytest.mark.parametrize("lenient", ["true", "false"])
def test_duplicate_keys_use_last_value(spark, table, lenient):
    node_json = json.dumps(
        model_node("Damp", ["kitchen_humidity"], ["predicted_humidity"])
    )
    # Synthetic data: a valid document with a duplicate key, followed by several malformed variants.
    json_text = f'{{"@graph": [], "@graph": [{node_json}]}}'
    documents = [
        json_text,
        json_text[:-1],
        json_text + "{}",
        json_text.replace("[]", "NaN", 1),
        f"[{json_text}]",
        "",
        None,
    ]
    registries_df = table(
        "registries",
        [(n, None, "main", document) for n, document in enumerate(documents)],
    )
    with changed_settings(spark, {ALLOW_DUPLICATE_KEYS_CONF: lenient}):
        parsed_df = parse_registries(registries_df).selectExpr(
            "registry_id", "readable", "array_size(models)"
        )
        assert_same_rows(
            parsed_df,
            [(0, True, 1), *((n, False, None) for n in range(1, len(documents)))],
        )


def test_edge_case_registries_parse_identically_with_duplicate_keys_disallowed(
    spark, odd
):
    expected = parse_registries(odd("registries")).toArrow()
    with changed_settings(spark, {ALLOW_DUPLICATE_KEYS_CONF: "false"}):
        assert_same_rows(parse_registries(odd("registries")), expected)


@pytest.mark.parametrize("lenient", ["true", "false"])
def test_description_over_parser_limit_does_not_drop_model(spark, table, lenient):
    node = model_node("Damp", ["kitchen_humidity"], ["predicted_humidity"])
    json_text = json.dumps(
        {
            "@graph": [
                node
                | {"description": {"value": 'A "long" story \\ goes on. ' * 800_000}}
            ]
        }
    )
    registries_df = table(
        "registries",
        [(1, None, "whole", json_text), (2, None, "cut off", json_text[:-9])],
    )
    with changed_settings(spark, {ALLOW_DUPLICATE_KEYS_CONF: lenient}):
        parsed_df = parse_registries(registries_df).select(
            "registry_id", "models.model_name"
        )
        assert_same_rows(parsed_df, [(1, ["Damp «model»"]), (2, None)])
