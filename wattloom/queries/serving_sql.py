"""The results of :mod:`wattloom.queries.serving` that need no forest, in DuckDB's SQL."""

from wattloom.queries.common_sql import (
    UPDATES,
    WIDE_DAYS,
    last_of_day_cte,
    quote_literals,
    snap_to_zero_sql,
)
from wattloom.queries.features_sql import NOISE_FREE_FEATURES
from wattloom.vocabulary import REQUEST_FEATURES

FILL_MISSING_INPUTS = f"""
WITH cells AS (
    FROM prediction_requests UNPIVOT INCLUDE NULLS (value FOR feature_name IN ({", ".join(REQUEST_FEATURES)}))
),
filled AS (
    SELECT *, last_value(value IGNORE NULLS) OVER so_far AS known,
        last_value(CASE WHEN value IS NOT NULL THEN request_id END IGNORE NULLS) OVER so_far AS from_request_id
    FROM cells WINDOW so_far AS (PARTITION BY site_id, registry_id, feature_name ORDER BY requested_at, request_id)
)
SELECT request_id, feature_name, coalesce(known, domain_default, sensor_default, 0) AS fallback_value,
    CASE WHEN known IS NULL THEN 'default' ELSE 'last-known' END AS fallback_type, from_request_id
FROM filled LEFT JOIN fallback_defaults USING (feature_name) WHERE value IS NULL"""

# Treat each request as a separate site containing only the readings up to its request time.
REQUEST_FEATURES_FROM_FEED = f"""
WITH {UPDATES},
seen AS (
    SELECT u.* REPLACE (request_id AS site_id)
    FROM prediction_requests r JOIN updates u ON u.site_id = r.site_id AND observed_at <= requested_at
),
site_days AS (WITH {last_of_day_cte("seen", "update_id")}, {WIDE_DAYS}),
latest AS (FROM ({NOISE_FREE_FEATURES}) QUALIFY obs_date = max(obs_date) OVER (PARTITION BY site_id))
SELECT request_id, obs_date AS feature_date, {", ".join(f"latest.{name}" for name in REQUEST_FEATURES)}
FROM prediction_requests LEFT JOIN latest ON latest.site_id = request_id"""

_WARMTH = "(1 - abs(x[-2] - 22) / 10)"
_MOISTURE = "(1 - abs(x[-1] - 45) / 30)"
_CLIMATE_OUTPUTS = ["predicted_temperature", "predicted_humidity"]

# Formula models in topological order: name -> (output, inputs, SQL expression over the input list x).
_FORMULAS = {
    "Presence": ("predicted_occupancy", ["kitchen_occupancy"], "x[1]"),
    "Warmth": ("predicted_temperature", ["avg_temperature"], "x[1]"),
    "Moisture": ("predicted_humidity", ["avg_humidity"], "x[1]"),
    "Carbon": ("predicted_co2", ["predicted_occupancy"], "400 + 600 * x[1]"),
    "Lamps": (
        "predicted_lighting",
        ["predicted_occupancy"],
        "least(greatest(0.8 * x[1], 0), 1)",
    ),
    "Ease": (
        "predicted_comfort_index",
        _CLIMATE_OUTPUTS,
        f"least(greatest(0.6 * {_WARMTH} + 0.4 * {_MOISTURE}, 0), 1)",
    ),
    "Setpoint": (
        "hvac_setpoint",
        ["predicted_comfort_index"],
        "least(greatest(22 - 4 * (x[1] - 0.5), 18), 26)",
    ),
    "FreshAir": (
        "air_quality_index",
        ["predicted_co2", *_CLIMATE_OUTPUTS],
        f"least(greatest(0.5 * (1 - (x[1] - 400) / 600) + 0.3 * {_WARMTH} + 0.2 * {_MOISTURE}, 0), 1)",
    ),
}


def _build_reachability_sql(model: str) -> str:
    output = _FORMULAS[model][0]
    consumer_conditions = "".join(
        f" OR {name}_runs"
        for name, (_, inputs, _) in _FORMULAS.items()
        if output in inputs
    )
    return f"""(list_contains(wanted, '{output}') IS TRUE){consumer_conditions} AS {model}_reached,
        {model}_reached AND (list_contains(offline_models, 'urn:ml:MLModel:{model}') IS NOT TRUE) AS {model}_runs"""


def _build_scoring_cte(model: str, earlier: str) -> str:
    output, inputs, formula_sql = _FORMULAS[model]
    imputed_inputs_sql = ", ".join(
        f"""coalesce(last_value({name} IGNORE NULLS) OVER so_far,
        (SELECT coalesce(domain_default, sensor_default) FROM fallback_defaults WHERE feature_name = '{name}'), 0)"""
        for name in inputs
    )
    return f"""
after_{model} AS (
    SELECT * RENAME (x AS {model}_inputs), if({model}_runs, {snap_to_zero_sql(formula_sql)}, NULL) AS {output}
    FROM (
        SELECT *, [{imputed_inputs_sql}] AS x FROM after_{earlier}
        WINDOW so_far AS (PARTITION BY site_id ORDER BY requested_at, request_id)
    )
)"""


def _build_model_runs_sql(model: str) -> str:
    output, inputs, _ = _FORMULAS[model]
    return f"""
    SELECT request_id, 'urn:ml:MLModel:{model}' AS model_id, {output} AS prediction, [{quote_literals(inputs)}] AS names,
        {model}_inputs AS inputs, if({model}_runs, {len(inputs)} - list_count([{", ".join(inputs)}]), 0) AS fallbacks
    FROM after_{model} WHERE {model}_reached"""


_FORMULA_RUNS_CTES = f"""
after_planning AS (SELECT *, {", ".join(map(_build_reachability_sql, reversed(_FORMULAS)))} FROM prediction_requests),
{",".join(map(_build_scoring_cte, _FORMULAS, ["planning", *_FORMULAS]))},
runs AS ({" UNION ALL".join(map(_build_model_runs_sql, _FORMULAS))})"""

SCORE_FORMULA_MODELS = f"""
WITH {_FORMULA_RUNS_CTES}
SELECT request_id, model_id,
    CASE WHEN prediction IS NULL THEN 'unavailable' WHEN fallbacks > 0 THEN 'degraded' ELSE 'complete' END AS status,
    prediction, fallbacks::INT AS fallbacks
FROM runs"""

_COALITION_VALUE_CASES = " ".join(
    f"WHEN 'urn:ml:MLModel:{model}' THEN {formula_sql}"
    for model, (_, _, formula_sql) in _FORMULAS.items()
)

EXPLAIN_FORMULA_MODELS = f"""
WITH {_FORMULA_RUNS_CTES},
cells AS (
    SELECT *, avg(input_value) OVER (PARTITION BY model_id, input_pos) AS background
    FROM (
        SELECT request_id, model_id, (generate_subscripts(inputs, 1) - 1)::INT AS input_pos,
            unnest(names) AS input_name, unnest(inputs) AS input_value, len(inputs)::INT AS width
        FROM runs WHERE prediction IS NOT NULL
    )
),
coalitions AS (
    SELECT request_id, model_id, members,
        list(if((members >> input_pos) % 2 = 1, input_value, background) ORDER BY input_pos) AS x
    FROM (SELECT *, unnest(range(1 << width)) AS members FROM cells) GROUP BY ALL
),
terms AS (
    SELECT cells.*, (members >> input_pos) % 2 AS is_member, (bit_count(members) - is_member)::INT AS partners,
        CASE model_id {_COALITION_VALUE_CASES} END * (2 * is_member - 1)
            * factorial(partners) * factorial(width - partners - 1) / factorial(width) AS term
    FROM cells JOIN coalitions USING (request_id, model_id)
),
contributions AS (
    SELECT request_id, model_id, input_pos, input_name, input_value, background, {snap_to_zero_sql("sum(term)")} AS contribution
    FROM terms GROUP BY ALL
)
SELECT own.*, (1 + count(*) FILTER (
        abs(other.contribution) - abs(own.contribution) > if(other.input_pos < own.input_pos, -1e-9, 1e-9)
    ))::INT AS place
FROM contributions own JOIN contributions other USING (request_id, model_id) GROUP BY ALL"""
