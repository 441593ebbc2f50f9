"""Score a cascade of formula-based models without training, model files or Python code on the executors.

The registry is compiled into the query plan: each level is a projection, and a window forward-fills the last-known
predictions between levels. All of these windows share one shuffle by site. Stored forests can be compiled alongside
the formulas, and either model type can depend on the other.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    flatten,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    size,
    struct,
    when,
)

from wattloom.functions.dates import calendar_columns, cyclical_weekday_columns
from wattloom.functions.forests import Forest
from wattloom.functions.formulas import Formula
from wattloom.kernels.cascade import DEFAULT, LAST_KNOWN, LIVE, runs_type
from wattloom.operators.model_catalog import attach_model_files, bind_models
from wattloom.operators.ordering import forward_fill, slice_groups
from wattloom.operators.planning import plan_requests
from wattloom.operators.scoring import EVENT_TIME_ORDER, Scores
from wattloom.runtime import checkpoint
from wattloom.sources.registries import parse_registries
from wattloom.vocabulary import REQUEST_FEATURES, TEMPORAL_FEATURES

log = logging.getLogger(__name__)

# Compiled forests are embedded in the query plan. This limit allows about 30 forests of 100 full trees of depth 5.
MAX_COMPILED_NODES = 200_000


@dataclass(frozen=True)
class FormulaModel:
    """A runnable model with its bound ``inputs``. ``number`` identifies the model in generated column names."""

    model_id: str
    number: int
    level: int
    dependencies: list[str]
    inputs: list[Row]
    formula: Formula | Forest


@dataclass(frozen=True)
class FormulaCascade:
    """A compiled registry: ``runnable`` models by ID in topological order, and a DataFrame of all ``models``."""

    registry_id: int
    producers: dict[str, str]
    runnable: dict[str, FormulaModel]
    models: DataFrame
    features: tuple[str, ...]


def load_formulas(
    registry: DataFrame,
    defaults: DataFrame,
    features: tuple[str, ...] = REQUEST_FEATURES,
    *,
    model_files: DataFrame | None = None,
    substitutes: Mapping[str, Formula] | None = None,
) -> FormulaCascade:
    """Compile the single document in ``registry`` into a cascade.

    In order of precedence, a model uses its own ``formula``, the ``substitutes`` entry for its only output (provided
    the model declares all of that substitute's inputs), or its forest from ``model_files``. A model is unavailable
    if none of these exists or the selected one is invalid.
    """
    parsed = checkpoint(parse_registries(registry))
    document = _get_single_document(parsed)
    texts = _formula_texts(document, substitutes or {})
    model_id = col("model_id")
    bound = bind_models(parsed, defaults, features)
    if model_files is None:
        bound = checkpoint(bound.withColumn("load_status", lit("formula_missing")))
        scorers = {}
    else:
        stored = checkpoint(attach_model_files(bound, model_files))
        bound = stored.drop("trees", "centers", "spreads")
        scorers = _load_forests(stored.filter(~model_id.isin(*texts)))

    runnable = {}
    for model in sorted(
        bound.filter(model_id.isin(*texts, *scorers)).collect(),
        key=lambda model: model.ancestors,
    ):
        if model.model_id in texts:
            formula = Formula(texts[model.model_id], _input_names(model))
            if validation_error := formula.flaw(registry.sparkSession):
                log.warning(
                    "The formula of %s is unusable: %s",
                    model.model_id,
                    validation_error,
                )
                continue
            scorers[model.model_id] = formula
        if not model.on_cycle:
            level = max(
                (
                    runnable[dep_id].level + 1
                    for dep_id in model.dependencies
                    if dep_id in runnable
                ),
                default=0,
            )
            runnable[model.model_id] = FormulaModel(
                model.model_id,
                len(runnable),
                level,
                model.dependencies,
                model.inputs,
                scorers[model.model_id],
            )

    is_valid = model_id.isin(*scorers)
    status = (
        when(is_valid, "loaded")
        .when(model_id.isin(*texts), "formula_unusable")
        .otherwise(col("load_status"))
    )
    models = bound.withColumns({"load_status": status, "loadable": is_valid})
    sorted_runnable = dict(sorted(runnable.items(), key=lambda entry: entry[1].level))
    return FormulaCascade(
        document.registry_id, document.producers, sorted_runnable, models, features
    )


def formulas_by_output(registry: DataFrame) -> dict[str, Formula]:
    """Map each output of the single document in ``registry`` to its producer's formula, if it has one."""
    document = _get_single_document(parse_registries(registry))
    formulas = {
        m.model_id: Formula(m.formula, _input_names(m))
        for m in document.models
        if m.formula is not None
    }
    return {
        output: formulas[producer]
        for output, producer in document.producers.items()
        if producer in formulas
    }


def score_requests(requests: DataFrame, cascade: FormulaCascade) -> Scores:
    """Evaluate the formulas each request needs, regardless of which registry the request references.

    The result has the same schema as forest scores. A missing input falls back to its last-known value from the
    site's earlier requests, then to its default. If a formula does not return a finite value, its model is treated
    as unavailable for that request.
    """
    site_key = ["site_id"]
    order_by = list(EVENT_TIME_ORDER)
    sliced = slice_groups(requests, site_key, order_by)
    df = plan_requests(sliced.rows.withColumns(_graph_columns(cascade)))
    for _, level_models in groupby(
        cascade.runnable.values(), key=lambda model: model.level
    ):
        models = list(level_models)
        live_values = {
            f"latest_{m.number}_{b.input_pos}": _live_value(b, cascade)
            for m in models
            for b in m.inputs
        }
        df = forward_fill(replace(sliced, rows=df), site_key, order_by, live_values)
        df = df.select("*", *(_filled_inputs(model, live_values) for model in models))
        df = df.select("*", *map(_prediction, models))
        # Filling across a skewed site's slices reads the rows twice. Checkpoint so the plan doesn't double per level.
        df = checkpoint(df) if sliced.any_cut else df

    model_ids = lit(list(cascade.runnable))
    runs = array(*map(_run, cascade.runnable.values()))
    all_runs = map_from_arrays(model_ids.cast("array<string>"), runs).cast(
        runs_type(with_inputs=True)
    )
    successful_runs = map_filter(
        all_runs, lambda _, run: run["prediction"].isNotNull()
    ).alias("runs")
    registry_id = lit(cascade.registry_id).cast("long").alias("registry_id")
    return Scores(
        df.select("request_id", "site_id", registry_id, "outputs", successful_runs),
        cascade.models,
    )


def _get_single_document(parsed: DataFrame) -> Row:
    documents = parsed.select("registry_id", "producers", "models").take(2)
    if len(documents) != 1 or documents[0].models is None:
        raise ValueError("Formulas are served from exactly one readable registry.")
    return documents[0]


def _input_names(model: Row) -> tuple[str, ...]:
    return tuple(model_input.input_name for model_input in model.inputs)


def _formula_texts(document: Row, substitutes: Mapping[str, Formula]) -> dict[str, str]:
    """Return formula text by model ID. Multi-output models get no substitute, since their outputs share one value."""
    substitutes_by_model = {
        producer: substitutes.get(output)
        for output, producer in document.producers.items()
    }
    texts = {}
    for model in document.models:
        substitute = substitutes_by_model.get(model.model_id)
        if model.formula is not None:
            texts[model.model_id] = model.formula
        elif (
            substitute
            and len(model.outputs) == 1
            and set(substitute.input_names) <= set(_input_names(model))
        ):
            texts[model.model_id] = substitute.text
    return texts


def _load_forests(stored: DataFrame) -> dict[str, Forest]:
    """Return loadable forests by model ID, checking the total node count before collecting them to the driver."""
    loadable = stored.filter("loadable").select(
        "model_id", "trees", "centers", "spreads"
    )
    node_count = loadable.agg(F.sum(size(flatten("trees")))).first()[0] or 0
    if node_count > MAX_COMPILED_NODES:
        raise ValueError(
            f"Forests of {node_count} nodes are too large to compile. Serve them without formulas."
        )
    return {model_id: Forest(*fields) for model_id, *fields in loadable.collect()}


def _graph_columns(cascade: FormulaCascade) -> dict[str, Column]:
    """Return the registry's producers and dependency graph as literal columns for request planning."""

    def to_string_array(values) -> Column:
        return lit(list(values)).cast("array<string>")

    steps = [
        struct(lit(m.model_id), to_string_array(m.dependencies))
        for m in cascade.runnable.values()
    ]
    return {
        "producers": map_from_arrays(
            to_string_array(cascade.producers),
            to_string_array(cascade.producers.values()),
        ),
        "runnable": array(*reversed(steps)).cast(
            "array<struct<model_id string, dependencies array<string>>>"
        ),
    }


def _live_value(binding: Row, cascade: FormulaCascade) -> Column:
    """Resolve an input from the current request: an upstream prediction, sensor value, temporal feature or null."""
    if binding.source_model in cascade.runnable:
        return col(f"prediction_{cascade.runnable[binding.source_model].number}")
    if binding.feature_pos is None:
        return lit(None).cast("double")
    if binding.feature_pos < len(cascade.features):
        return col(f"`{cascade.features[binding.feature_pos]}`")
    date = col("requested_at").cast("date")
    name = TEMPORAL_FEATURES[binding.feature_pos - len(cascade.features)]
    return (calendar_columns(date) | cyclical_weekday_columns(date))[name].cast(
        "double"
    )


def _filled_inputs(model: FormulaModel, live_values: dict[str, Column]) -> Column:
    values, origins = [], []
    for binding in model.inputs:
        name = f"latest_{model.number}_{binding.input_pos}"
        values.append(coalesce(name, lit(binding.default_value)))
        origins.append(
            when(live_values[name].isNotNull(), LIVE)
            .when(isnotnull(name), LAST_KNOWN)
            .otherwise(DEFAULT)
        )
    filled = struct(
        array(*values).alias("input_values"), array(*origins).alias("input_origins")
    )
    return filled.alias(f"inputs_{model.number}")


def _prediction(model: FormulaModel) -> Column:
    value = model.formula.over(f"inputs_{model.number}.input_values")
    return when(array_contains("run_models", model.model_id), value).alias(
        f"prediction_{model.number}"
    )


def _run(model: FormulaModel) -> Column:
    values, origins = (
        col(f"inputs_{model.number}.{field}")
        for field in ("input_values", "input_origins")
    )
    prediction = col(f"prediction_{model.number}").alias("prediction")
    return struct(
        prediction,
        size(array_remove(origins, LIVE)).alias("fallbacks"),
        values,
        origins,
    )
