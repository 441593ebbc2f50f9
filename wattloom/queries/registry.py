"""Model registry queries: model metadata, validation and dependency lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from wattloom.operators import lineage, model_catalog
from wattloom.plans import ingest
from wattloom.runtime import new_scratch_path
from wattloom.sources.registries import (
    MODEL_KEY,
    explode_models,
    build_dependency_table,
    parse_registries,
)
from wattloom.sources.tables import read_table
from wattloom.vocabulary import REQUEST_FEATURES


def load_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each declared model with its inputs, outputs, files and recorded metrics."""
    documents = read_table(spark, data_dir, "registries")
    return ingest.load_registries(documents, new_scratch_path(spark, "registries"))[
        "models"
    ]


def resolve_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declared input's serving-time source, whether it can be bound, and its default value."""
    defaults = read_table(spark, data_dir, "fallback_defaults")
    inputs = model_catalog.bind_inputs(
        explode_models(_load_parsed_registries(spark, data_dir)),
        defaults,
        REQUEST_FEATURES,
    )
    return inputs.select(
        *MODEL_KEY,
        "input_pos",
        "input_name",
        "input_source",
        "kind",
        "bound",
        "default_value",
    )


def validate_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues in each registry that would break or silently alter training and serving."""
    return lineage.problems(_load_parsed_registries(spark, data_dir))


def model_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each registry's dependency edges from explicit links and inputs produced by other models."""
    return build_dependency_table(_load_parsed_registries(spark, data_dir))


def output_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each output name to the model that produces it."""
    return lineage.producers(_load_parsed_registries(spark, data_dir))


def model_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's dependency level, ancestor count and training order."""
    return lineage.compute_model_levels(_load_parsed_registries(spark, data_dir))


def application_required_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each application's direct and transitive model dependencies."""
    return lineage.required_models(_load_parsed_registries(spark, data_dir))


def model_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each declared model can be loaded from its registry's files, with any failure reason."""
    files = read_table(spark, data_dir, "model_files")
    models = model_catalog.attach_model_files(
        explode_models(_load_parsed_registries(spark, data_dir)), files
    )
    return models.select(
        *MODEL_KEY,
        col("load_status").alias("status"),
        array_size("trees").alias("tree_count"),
    )


def missing_model_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all models downstream of each model that fails to load."""
    files = read_table(spark, data_dir, "model_files")
    return lineage.load_failure_impact(
        model_catalog.attach_model_files(
            lineage.trace_dependencies(_load_parsed_registries(spark, data_dir)), files
        )
    )


def output_feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each output to its upstream sensor features for outage impact analysis."""
    return lineage.feature_lineage(_load_parsed_registries(spark, data_dir))


def _load_parsed_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_registries(read_table(spark, data_dir, "registries"))
