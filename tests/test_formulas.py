"""Tests for formula models: allowed syntax, fallback behavior and Shapley values."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest

from tests.brute_force import BruteForceReference, Registry, exact_shapley_values
from tests.comparing import assert_same_rows, to_records
from tests.odd_tables import MODEL_ID_PREFIX, model_node
from wattloom.functions.formulas import Formula
from wattloom.operators import answers, formula_scoring
from wattloom.operators.coalitions import coalition_weights
from wattloom.plans import serving
from wattloom.sources.registries import comfort_formulas
from wattloom.vocabulary import REQUEST_FEATURES


@pytest.fixture(scope="module")
def registry_of(table):
    """Return a factory that builds a registry from ``(name, inputs, output, formula)`` tuples."""

    def build_registry(*models: tuple):
        nodes = [
            model_node(name, inputs, [out]) | {"formula": {"value": text}}
            for name, inputs, out, text in models
        ]
        return table(
            "registries", [(0, None, "formulas", json.dumps({"@graph": nodes}))]
        )

    return build_registry


@pytest.fixture(scope="module")
def comfort(spark, odd):
    return formula_scoring.load_formulas(
        comfort_formulas(spark), odd("fallback_defaults")
    )


def test_formulas_evaluate_as_doubles_without_raising(spark):
    expected = {
        "-a / 4 + .5e1": 4.5,
        "IF(a > 1 and not büro != 0, pow(a, 3), 1.)": 8.0,
        "2000000000 * 2000000000 * 4": 1.6e19,
        "try_divide(a, büro)": None,
        "sqrt(-a)": None,
        "exp(1000 * a)": None,
    }
    columns = [Formula(text, ("a", "büro")).over("inputs") for text in expected]
    assert list(
        spark.sql("SELECT array(2D, 0D) AS inputs").select(columns).first()
    ) == list(expected.values())


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a +",
        "b",
        "a / a",
        "a / 0.0",
        "a --1",
        "a /* 2 */",
        "abs(a, a)",
        "(select 1)",
        "reflect('x', 'y')",
        "a[0]",
    ],
)
def test_rejects_invalid_formulas(spark, text):
    assert Formula(text, ("a",)).flaw(spark)


def test_formula_cascade_uses_one_shuffle_and_no_python_udfs(odd, comfort, capsys):
    answers.results_by_model(
        formula_scoring.score_requests(odd("prediction_requests"), comfort).rows
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_offline_occupancy_model_degrades_only_downstream_models(table, comfort):
    outputs = ["predicted_co2", "hvac_setpoint", "predicted_comfort_index"]
    base_request = {
        "wanted": outputs,
        "kitchen_occupancy": 0.5,
        "avg_temperature": 27.0,
        "avg_humidity": 45.0,
    }
    cases = {
        "normal": (1, None),
        "warm": (1, [MODEL_ID_PREFIX + "Presence"]),
        "cold": (2, [MODEL_ID_PREFIX + "Presence"]),
    }
    rows = [
        base_request
        | {
            "request_id": n,
            "site_id": site,
            "requested_at": datetime(2025, 3, 1, n),
            "offline_models": offline,
        }
        for n, (site, offline) in enumerate(cases.values())
    ]
    scored_df = formula_scoring.score_requests(
        table("prediction_requests", rows), comfort
    ).rows
    expected = [
        (0, outputs[0], 700.0, "complete"),
        (1, outputs[0], 700.0, "degraded"),
        (2, outputs[0], 580.0, "degraded"),
    ]
    expected += [
        (n, name, value, "complete")
        for n in range(3)
        for name, value in zip(outputs[1:], (21.2, 0.7))
    ]
    assert_same_rows(
        answers.results_by_output(scored_df).drop("request_fallbacks"), expected
    )


def test_serving_registry_with_invalid_models_matches_reference(
    odd, odd_dir, registry_of, tmp_path
):
    weekday = {"name": "day_of_week", "source": "temporal"}
    occupancy = ("Presence", "predicted_occupancy")
    upstream_inputs = [
        ("Load", "predicted_energy"),
        ("Egg", "egg"),
        ("Typo", "shared"),
        ("Ghost", "x"),
    ]
    models = [
        (
            "Setpoint",
            upstream_inputs,
            "hvac_setpoint",
            "predicted_energy - egg + shared + x",
        ),
        (
            "Presence",
            ["lab_occupancy", weekday, "hour"],
            "predicted_occupancy",
            "lab_occupancy * day_of_week + hour",
        ),
        (
            "Load",
            ["kettle_power", occupancy],
            "predicted_energy",
            "abs(kettle_power) + predicted_occupancy / 2",
        ),
        ("Egg", [("Egg", "egg")], "egg", "egg"),
        ("Typo", [occupancy], "shared", "occupancy"),
        ("Forest", [occupancy], "wide", None),
    ]
    registry_df = registry_of(*models)
    result = serving.answer_with_formulas(
        odd("prediction_requests"), odd("fallback_defaults"), str(tmp_path), registry_df
    )

    reference = BruteForceReference(odd_dir)
    ref_registry = Registry(to_records(registry_df)[0], {})
    ref_registry.runnable = {MODEL_ID_PREFIX + name for name, *_ in models[:3]}
    ref_registry.models[MODEL_ID_PREFIX + "Setpoint"].predict = (
        lambda x: x[0] - x[1] + x[2] + x[3]
    )
    ref_registry.models[MODEL_ID_PREFIX + "Presence"].predict = (
        lambda x: x[0] * x[1] + x[2]
    )
    ref_registry.models[MODEL_ID_PREFIX + "Load"].predict = (
        lambda x: abs(x[0]) + x[1] / 2
    )
    reference.registries, reference.requests = {0: ref_registry}, [
        request | {"registry_id": 0} for request in reference.requests
    ]
    assert_same_rows(result["predictions"], list(reference.score_requests()))
    assert_same_rows(result["fallbacks"], list(reference.request_fallback_log()))
    unloadable = [
        (0, MODEL_ID_PREFIX + "Typo", "formula_unusable"),
        (0, MODEL_ID_PREFIX + "Forest", "formula_missing"),
    ]
    assert_same_rows(result["unloadable_models"], unloadable)


def test_no_valid_formulas_returns_empty_and_multiple_registries_raise(
    odd, registry_of, tmp_path
):
    common_args = odd("prediction_requests"), odd("fallback_defaults"), str(tmp_path)
    invalid_registry_df = registry_of(
        ("Load", ["kettle_power"], "predicted_energy", "kettle_power +")
    )
    assert serving.explain_formulas(*common_args, invalid_registry_df)[
        "explanations"
    ].isEmpty()
    with pytest.raises(ValueError, match="exactly one"):
        serving.answer_with_formulas(*common_args, odd("registries"))


def test_exact_and_sampled_shapley_values_match_linear_closed_form(
    odd, registry_of, tmp_path
):
    def build_linear_formula(num_inputs: int) -> tuple:
        names = list(REQUEST_FEATURES[:num_inputs])
        return names, " + ".join(f"{i - 2} * {name}" for i, name in enumerate(names))

    (narrow_inputs, narrow_formula), (wide_inputs, wide_formula) = build_linear_formula(
        4
    ), build_linear_formula(12)
    registry_df = registry_of(
        ("Narrow", narrow_inputs, "predicted_energy", narrow_formula),
        ("Wide", wide_inputs, "wide", wide_formula),
    )
    result = serving.explain_formulas(
        odd("prediction_requests"), odd("fallback_defaults"), str(tmp_path), registry_df
    )
    rows = to_records(result["explanations"])
    assert {row["place"] for row in rows} == set(range(1, 13))
    for row in rows:
        closed_form = (row["input_pos"] - 2) * (row["input_value"] - row["background"])
        assert row["contribution"] == pytest.approx(closed_form, abs=1e-8)


@pytest.mark.parametrize(
    ("width", "tolerance"), [(1, 1e-9), (5, 1e-9), (10, 1e-9), (12, 0.02)]
)
def test_coalition_weights_yield_shapley_values(width, tolerance):
    def value_fn(coalition: frozenset) -> float:
        return math.tanh(sum(math.sin(member + 1) for member in coalition)) / 2

    weights = coalition_weights(width)
    actual = [
        sum(value_fn(coalition) * weight[i] for coalition, weight in weights.items())
        for i in range(width)
    ]
    assert actual == pytest.approx(exact_shapley_values(width, value_fn), abs=tolerance)
    assert sum(actual) == pytest.approx(
        value_fn(frozenset(range(width))) - value_fn(frozenset())
    )
