"""Model registries: JSON-LD documents that declare models, their inputs and outputs, and applications.

Each registry is kept as a single row, with its models in an array column. Graph queries are array
expressions on that row, so any number of registries can be processed without a shuffle.
"""

from __future__ import annotations

from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    inline,
    make_valid_utf8,
    map_contains_key,
    map_from_arrays,
    posexplode,
    regexp_extract,
    transform,
    try_variant_get,
    when,
)

from wattloom.functions.projection import with_columns_once
from wattloom.functions.text import parse_json_object, blank_oversized_strings
from wattloom.kernels.documents import without_repeated_keys
from wattloom.runtime import use_all_cores
from wattloom.sources.files import read_text_files
from wattloom.sources.tables import SCHEMAS

MODEL_KEY = ["registry_id", "model_id"]

# An input source with this prefix is an implicit dependency, even if dependsOn omits it.
MODEL_ID_PREFIX_SETTING = "spark.wattloom.modelIdPrefix"
DEFAULT_MODEL_ID_PREFIX = "urn:ml:MLModel:"

# Input names must match the lowercase feature columns exactly, unless this setting lowercases them first.
LOWER_CASE_INPUTS_SETTING = "spark.wattloom.lowerCaseInputNames"

_GRAPH_TYPE = """array<struct<
    id string,
    type string,
    name struct<value string>,
    modelType struct<value string>,
    modelPath struct<value string>,
    scalerPath struct<value string>,
    formula struct<value string>,
    dependsOn struct<object variant>,
    inputs struct<value array<struct<name string, source string, attribute string, fromModel variant>>>,
    outputs struct<value array<struct<name string, unit string>>>,
    metrics struct<value struct<r2_score double, mae double, trainingSamples bigint>>,
    requiredOutputs struct<value array<string>>
>>"""

# Deduplicate nodes by id and type, keeping the last occurrence.
_CURRENT_NODES = """
    filter(
        transform(nodes, (node, pos) -> struct(node AS node, pos AS pos)),
        entry -> entry.node.id IS NOT NULL
            AND NOT array_contains(slice(node_keys, entry.pos + 2, size(nodes)), node_keys[entry.pos])
    )"""

_MODELS = """
    transform(filter(current, entry -> entry.node.type = 'MLModel'), entry -> struct(
        entry.node.id AS model_id,
        entry.pos AS graph_pos,
        entry.node.name.value AS model_name,
        entry.node.modelType.value AS model_type,
        transform(coalesce(entry.node.inputs.value, array()), input -> struct(
            {input_name} AS input_name,
            input.source AS input_source,
            input.attribute AS attribute,
            CASE WHEN to_json(input.fromModel) = 'true' THEN 'model'
                 WHEN input.source = 'temporal' THEN 'temporal'
                 ELSE 'sensor' END AS kind
        )) AS inputs,
        coalesce(entry.node.outputs.value, array()) AS outputs,
        array_compact(coalesce(
            try_cast(entry.node.dependsOn.object AS array<string>),
            array(try_cast(entry.node.dependsOn.object AS string))
        )) AS explicit,
        substring_index(entry.node.modelPath.value, '/', -1) AS forest_file,
        substring_index(entry.node.scalerPath.value, '/', -1) AS scaler_file,
        entry.node.formula.value AS formula,
        entry.node.metrics.value.r2_score AS r2,
        entry.node.metrics.value.mae AS mae,
        entry.node.metrics.value.trainingSamples AS samples
    ))"""

_APPLICATIONS = """
    transform(filter(current, entry -> entry.node.type = 'MLApplication'), entry -> struct(
        entry.node.id AS application_id,
        entry.node.name.value AS application_name,
        array_distinct(array_compact(coalesce(entry.node.requiredOutputs.value, array()))) AS required_outputs
    ))"""

_REPEATED_IDS = """
    array_distinct(filter(
        node_keys, (key, pos) -> key.type = 'MLModel' AND array_position(node_keys, key) <= pos
    ).id)"""

_PRODUCERS = """
    map_from_entries(transform(
        array_distinct(array_compact(flatten(models.outputs).name)),
        name -> struct(name, element_at(filter(models, model -> array_contains(model.outputs.name, name)), -1).model_id)
    ))"""


def read_registry_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``*.json`` and ``*.jsonld`` files as the ``registries`` table.

    Files under ``<folder>/<site_id>/`` are site-specific; all others are shared.
    """
    return read_text_files(spark, folder, "*.{json,jsonld}").select(
        col("file_id").alias("registry_id"),
        "site_id",
        regexp_extract("file_path", r"([^/]*)\.\w+\z", 1).alias("registry_name"),
        col("text").alias("json_text"),
    )


def comfort_formulas(spark: SparkSession) -> DataFrame:
    """Load the bundled registry of CO2, lighting, comfort, setpoint and air quality formulas."""
    text = (
        resources.files(__package__)
        .joinpath("comfort_formulas.jsonld")
        .read_text(encoding="utf-8")
    )
    row = {
        "registry_id": 0,
        "site_id": None,
        "registry_name": "comfort_formulas",
        "json_text": text,
    }
    return spark.createDataFrame(pa.Table.from_pylist([row]), SCHEMAS["registries"])


def should_lowercase_input_names(spark: SparkSession) -> bool:
    """Return whether input names are lowercased before being matched to feature columns."""
    return spark.conf.get(LOWER_CASE_INPUTS_SETTING, "false") == "true"


def parse_registries(registries: DataFrame) -> DataFrame:
    """Parse each registry document into one row. The parsed columns are null if it isn't ``readable``.

    The result has the arrays ``models``, ``applications`` and ``repeated_ids``, plus two maps: ``edges`` from a model
    id to its dependencies, and ``producers`` from an output name to the last model that declares it.
    """
    prefix = registries.sparkSession.conf.get(
        MODEL_ID_PREFIX_SETTING, DEFAULT_MODEL_ID_PREFIX
    )
    input_name_sql = (
        "lower(input.name)"
        if should_lowercase_input_names(registries.sparkSession)
        else "input.name"
    )

    def is_model_reference(model_input: Column) -> Column:
        return (model_input["kind"] == "model") & model_input[
            "input_source"
        ].startswith(prefix)

    def with_dependencies(model: Column) -> Column:
        implicit_deps = F.filter(model["inputs"], is_model_reference)["input_source"]
        dependencies = array_union(model["explicit"], implicit_deps)
        return model.withField("implicit", implicit_deps).withField(
            "dependencies", dependencies
        )

    documents = _with_graph_nodes(use_all_cores(registries, "registry_id"))
    keyed_df = with_columns_once(
        documents,
        node_keys=expr("transform(nodes, node -> struct(node.id, node.type))"),
    )
    models_df = with_columns_once(
        with_columns_once(keyed_df, current=expr(_CURRENT_NODES)),
        models=transform(
            expr(_MODELS.format(input_name=input_name_sql)), with_dependencies
        ),
    )
    return models_df.select(
        "registry_id",
        "site_id",
        "registry_name",
        col("nodes").isNotNull().alias("readable"),
        "models",
        expr(_APPLICATIONS).alias("applications"),
        expr(_REPEATED_IDS).alias("repeated_ids"),
        map_from_arrays("models.model_id", "models.dependencies").alias("edges"),
        expr(_PRODUCERS).alias("producers"),
    )


def sensor_names() -> Column:
    """Return the distinct sensor input names across all models of a parsed registry."""
    sensor_inputs = F.filter(
        flatten("models.inputs"), lambda model_input: model_input["kind"] == "sensor"
    )
    return array_distinct(sensor_inputs["input_name"]).alias("sensor_names")


def explode_models(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed registries into one row per model.

    Each row includes its registry's ``edges``, :func:`sensor_names` and an ``outputs_of`` map keyed by model id.
    """
    outputs_map = map_from_arrays(
        "models.model_id", expr("transform(models, model -> model.outputs.name)")
    )
    graphs = parsed_df.select(
        "registry_id",
        "site_id",
        "edges",
        sensor_names(),
        outputs_map.alias("outputs_of"),
        "models",
    )
    return graphs.select("*", inline("models")).drop("models")


def build_model_table(parsed_df: DataFrame) -> DataFrame:
    """Build a flat table of models with their artifact file names and recorded metrics."""
    return explode_models(parsed_df).select(
        *MODEL_KEY,
        "graph_pos",
        "model_name",
        "model_type",
        col("inputs.input_name").alias("input_names"),
        col("outputs.name").alias("output_names"),
        "forest_file",
        "scaler_file",
        "r2",
        "mae",
        "samples",
    )


def build_input_table(parsed_df: DataFrame) -> DataFrame:
    """Return one row per model and input."""
    inputs = explode_models(parsed_df).select(
        *MODEL_KEY, posexplode("inputs").alias("input_pos", "input")
    )
    return inputs.select(*MODEL_KEY, "input_pos", "input.*")


def build_output_table(parsed_df: DataFrame) -> DataFrame:
    """Return one row per model and output."""
    outputs = explode_models(parsed_df).select(
        *MODEL_KEY, posexplode("outputs").alias("output_pos", "output")
    )
    return outputs.select(
        *MODEL_KEY, "output_pos", col("output.name").alias("output_name"), "output.unit"
    )


def build_dependency_table(parsed_df: DataFrame) -> DataFrame:
    """Return one row per model and dependency, with flags for explicit, implicit and declared in the registry."""
    edges = explode_models(parsed_df).withColumn("depends_on", explode("dependencies"))
    return edges.select(
        *MODEL_KEY,
        "depends_on",
        array_contains("explicit", col("depends_on")).alias("is_explicit"),
        array_contains("implicit", col("depends_on")).alias("is_implicit"),
        map_contains_key("edges", col("depends_on")).alias("is_declared"),
    )


def build_application_table(parsed_df: DataFrame) -> DataFrame:
    """Return one row per application, with its distinct required outputs."""
    return parsed_df.select("registry_id", inline("applications"))


def _with_graph_nodes(registries: DataFrame) -> DataFrame:
    """Parse each document's graph into a ``nodes`` column. Duplicate JSON keys resolve to the last value.

    If the session's parser disallows duplicate keys, documents that fail to parse are deduplicated in a Python UDF
    and parsed again. Strings over twenty million characters, such as an embedded manual, are read as empty.
    """
    registries = with_columns_once(
        registries, parsable=blank_oversized_strings(col("json_text"))
    )
    text = col("parsable")
    document = parse_json_object(text)
    if (
        registries.sparkSession.conf.get("spark.sql.variant.allowDuplicateKeys")
        != "true"
    ):
        registries = with_columns_once(registries, document=document)
        rejected_text = when(col("document").isNull(), make_valid_utf8(text))
        deduplicate_keys_udf = arrow_udf(
            without_repeated_keys, "string"
        ).asNondeterministic()
        registries = registries.withColumn(
            "rewritten", deduplicate_keys_udf(rejected_text)
        )
        document = coalesce("document", parse_json_object(col("rewritten")))
    return with_columns_once(
        registries, nodes=try_variant_get(document, '$["@graph"]', _GRAPH_TYPE)
    )
