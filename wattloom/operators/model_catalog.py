"""Resolve the stored files, input bindings and default values needed to run declared models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    lower,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from wattloom.functions.lookups import index_of
from wattloom.functions.projection import alias_columns
from wattloom.operators.lineage import trace_dependencies
from wattloom.sources.registries import MODEL_KEY, should_lowercase_input_names
from wattloom.vocabulary import TEMPORAL_FEATURES


def attach_model_files(models: DataFrame, model_files: DataFrame) -> DataFrame:
    """Add ``load_status`` and ``loadable``, plus ``trees``, ``centers`` and ``spreads`` for loadable models.

    Files are matched by name. Files saved by this library also record which model they were trained for and match
    only that model, even if another model references the same file name.
    """
    trained_for = (
        col("model_id")
        if "model_id" in model_files.columns
        else lit(None).cast("string")
    )

    def join_file(df: DataFrame, kind: str, *content_cols: str) -> DataFrame:
        join_cols = {
            "file_registry": col("registry_id"),
            "file_name": col("file_name"),
            "trained_for": trained_for,
        }
        files = model_files.select(
            *alias_columns(join_cols), lit(True).alias(f"has_{kind}"), *content_cols
        )
        matches_file = (col("file_registry") == col("registry_id")) & (
            col("file_name") == col(f"{kind}_file")
        )
        matches_model = col("trained_for").isNull() | (
            col("trained_for") == col("model_id")
        )
        return df.join(files, matches_file & matches_model, "left").drop(*join_cols)

    def matches_input_count(count: Column) -> Column:
        return count.eqNullSafe(array_size("inputs"))

    status = (
        when(col("has_forest").isNull(), "forest_missing")
        .when(
            get("trees", 0).isNull() | ~matches_input_count(col("input_count")),
            "forest_unusable",
        )
        .when(col("scaler_file").isNull(), "loaded")
        .when(col("has_scaler").isNull(), "scaler_missing")
        .when(
            matches_input_count(array_size("centers"))
            & matches_input_count(array_size("spreads")),
            "loaded",
        )
        .otherwise("scaler_unusable")
    )
    # Join the forests last to avoid shuffling them through the scaler join as well.
    joined = join_file(
        join_file(models, "scaler", "centers", "spreads"),
        "forest",
        "input_count",
        "trees",
    )
    return joined.withColumns(
        {"load_status": status, "loadable": status == "loaded"}
    ).select(
        *models.columns,
        "load_status",
        "loadable",
        *(
            when(col("loadable"), col(name)).alias(name)
            for name in ("trees", "centers", "spreads")
        ),
    )


def bind_inputs(
    models: DataFrame,
    defaults: DataFrame,
    sensor_features: tuple[str, ...],
    *,
    any_sensor: bool = False,
) -> DataFrame:
    """Return one row per model input, with its ``default_value`` and whether it resolves to a source (``bound``).

    Inputs bind by exact name. ``feature_pos`` indexes into the sensor features, followed by the temporal features
    and, if ``any_sensor`` is set, the registry's ``sensor_names``. ``source_model`` is the upstream model that
    supplies the input.
    """
    kind = col("kind")
    name = col("input_name")
    source = col("input_source")
    is_declared_output = array_contains(col("outputs_of")[source], col("attribute"))
    is_dependency_output = array_contains("dependencies", source) & is_declared_output
    sensor_pos = index_of(sensor_features, name)
    if any_sensor:
        offset = len(sensor_features) + len(TEMPORAL_FEATURES)
        sensor_pos = coalesce(
            sensor_pos, offset + array_position("sensor_names", name).cast("int") - 1
        )
    bindings = {
        "feature_pos": when(kind == "sensor", sensor_pos).when(
            kind == "temporal", len(sensor_features) + index_of(TEMPORAL_FEATURES, name)
        ),
        "source_model": when((kind == "model") & is_dependency_output, source),
        "default_value": default_value(),
    }
    return (
        models.select("*", posexplode("inputs").alias("input_pos", "input"))
        .select("*", "input.*")
        .join(
            normalize_default_names(defaults),
            col("input_name") == col("feature_name"),
            "left",
        )
        .withColumns(bindings)
        .withColumn(
            "bound", col("feature_pos").isNotNull() | col("source_model").isNotNull()
        )
        .drop("input", *defaults.columns)
    )


def normalize_default_names(defaults: DataFrame) -> DataFrame:
    """Lowercase feature names if input names are lowercased. On a collision, prefer the already-lowercase entry."""
    if not should_lowercase_input_names(defaults.sparkSession):
        return defaults
    values = (
        max_by(name, "feature_name").alias(name)
        for name in ("domain_default", "sensor_default")
    )
    return defaults.groupBy(lower("feature_name").alias("feature_name")).agg(*values)


def default_value() -> Column:
    """Coalesce the domain default, sensor default and 0.0. Requires a prior outer join with ``fallback_defaults``."""
    return coalesce("domain_default", "sensor_default", lit(0.0))


def bind_models(
    parsed: DataFrame,
    defaults: DataFrame,
    sensor_features: tuple[str, ...],
    *,
    any_sensor: bool = False,
) -> DataFrame:
    """Return one row per model, with its :func:`bind_inputs` rows collected into an array.

    Each row has everything needed to run the model except its files. Models that are not part of a cycle can run
    in ascending order of ``ancestors``.
    """
    model_cols = [
        *MODEL_KEY,
        "site_id",
        "on_cycle",
        "ancestors",
        "dependencies",
        "forest_file",
        "scaler_file",
    ]
    binding = struct(
        "input_pos",
        "input_name",
        "input_source",
        "feature_pos",
        "source_model",
        "default_value",
    )
    return (
        bind_inputs(
            trace_dependencies(parsed), defaults, sensor_features, any_sensor=any_sensor
        )
        .groupBy(*model_cols, get("outputs", 0)["unit"].alias("output_unit"))
        .agg(sort_array(collect_list(binding)).alias("inputs"))
    )
