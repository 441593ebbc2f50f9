"""Train fleet-wide models on the pooled daily rows of all sites. Each forest fit is distributed across the cluster."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.functions.numeric import clip
from wattloom.functions.projection import alias_columns
from wattloom.kernels.histograms import BinnedForest
from wattloom.kernels.site_training import ForestSettings
from wattloom.operators import large_forests
from wattloom.operators.daily import DAY_KEY
from wattloom.operators.holdout import SETTINGS, scaler_aggregates, split_all_sites
from wattloom.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    checkpoint_to_parquet,
    use_all_cores,
)
from wattloom.sources.model_store import read_mllib_forests
from wattloom.sources.registries import MODEL_KEY
from wattloom.sources.tables import TREES_TYPE

# MLlib traverses every tree one row at a time. Above this row count, build histograms over batches of rows instead.
MAX_MLLIB_ROWS = 100_000

_MIN_ROWS_PER_TASK = 10_000
# Task count and size both scale with the square root of the row count: 40 tasks for 1M rows, 4,000 for 10B.
_ROOT_ROWS_PER_TASK = 25
_FITTED_SCHEMA = (
    "forest_no int, samples bigint, training_mean double, target_range array<double>,"
    f" centers array<double>, spreads array<double>, binned_trees {TREES_TYPE}"
)


class _LazyForestModel(RandomForestRegressionModel):
    """Forest model that creates Python tree wrappers lazily. PySpark's eager wrapping takes longer than a small fit."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _LazyForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class RegressionSpec:
    """A model's inputs and target, and whether to standardise the inputs before fitting."""

    inputs: list[Column]
    target: Column
    scaled: bool


@dataclass
class FleetModel:
    """A model trained on all sites. With too few complete rows it has no forest and predicts null."""

    inputs: list[Column]
    target: Column
    samples: int
    held_out: Column
    training_mean: float | None = None
    target_range: list[float] | None = None
    centers: list[float] | None = None
    spreads: list[float] | None = None
    forest: RandomForestRegressionModel | BinnedForest | None = None

    def scaled_inputs(self) -> list[Column]:
        """Return the inputs, standardised if the model has a scaler, with nulls replaced by zero."""
        values = self.inputs
        if self.centers:
            values = [
                (value - center) / scale
                for value, center, scale in zip(values, self.centers, self.spreads)
            ]
        return [coalesce(value, lit(0.0)) for value in values]

    def vector(self) -> Column:
        """Assemble :meth:`scaled_inputs` into an MLlib feature vector."""
        return array_to_vector(array(*self.scaled_inputs()))

    def predict(self, days: DataFrame, name: str) -> DataFrame:
        """Add the prediction as column ``name``, which is null if any input is null."""
        return with_predictions(days, {name: self})


@dataclass(frozen=True)
class TrainedCascades:
    """Result of :func:`train_cascades`.

    ``models`` holds the specs with their status, sample count, forest and scaler. ``predictions`` holds each
    trained model's predictions for its complete rows.
    """

    models: DataFrame
    predictions: DataFrame


def fit_model(
    days: DataFrame,
    inputs: list[Column],
    target: Column,
    *,
    scaled: bool,
    settings: ForestSettings = SETTINGS,
) -> FleetModel:
    """Fit a single regression using :func:`fit_models`."""
    return fit_models(days, [RegressionSpec(inputs, target, scaled)], settings)[0]


def fit_models(
    days: DataFrame,
    regressions: list[RegressionSpec],
    settings: ForestSettings = SETTINGS,
) -> list[FleetModel]:
    """For each regression, hold out 20% of its complete rows and fit the scaler and forest on the rest.

    A model's ``held_out`` is null for rows missing an input or the target. All models share the scans that
    compute splits and statistics, and their forests are fitted concurrently.
    """
    not_null_filters = [
        _all_not_null([*regression.inputs, regression.target])
        for regression in regressions
    ]
    models = [
        FleetModel(regression.inputs, regression.target, split.samples, split.held_out)
        for regression, split in zip(
            regressions, split_all_sites(days, not_null_filters, settings)
        )
    ]
    trainable = {
        index: model
        for index, model in enumerate(models)
        if model.samples >= settings.min_samples
    }
    for index, (target_stats, *input_stats) in _training_statistics(days, trainable):
        model = models[index]
        model.training_mean, model.target_range = target_stats.center, [
            target_stats.low,
            target_stats.high,
        ]
        if regressions[index].scaled:
            model.centers, model.spreads = [stats.center for stats in input_stats], [
                stats.spread for stats in input_stats
            ]
    _fit_forests(days, list(trainable.values()), settings)
    return models


def with_predictions(days: DataFrame, models: dict[str, FleetModel]) -> DataFrame:
    """Add a prediction column for each named model, which is null if any of its inputs is null.

    Rows are sent to Python workers at most once.
    """
    raw_predictions, predictions = {}, {}
    for name, model in models.items():
        if isinstance(model.forest, BinnedForest):
            raw_predictions[f"_{name}"] = large_forests.prediction(
                model.forest, model.scaled_inputs()
            )
        elif model.forest:
            scored_df = model.forest.transform(
                days.withColumn("_inputs", model.vector())
            )
            days = scored_df.withColumnRenamed("_prediction", f"_{name}").drop(
                "_inputs"
            )
        else:
            predictions[name] = lit(None).cast("double")
            continue
        predictions[name] = when(
            _all_not_null(model.inputs), clip(col(f"_{name}"), *model.target_range)
        )
    return (
        days.withColumns(raw_predictions)
        .withColumns(predictions)
        .drop(*(f"_{name}" for name in models))
    )


def serialize_models(spark: SparkSession, models: dict[int, FleetModel]) -> DataFrame:
    """Return one row per model with its index (``forest_no``), sample count, training mean, scaler and ``trees``."""
    scratch_dir = new_scratch_path(spark, "mllib")
    forests = {
        index: model.forest
        for index, model in models.items()
        if isinstance(model.forest, _LazyForestModel)
    }
    run_concurrently(
        spark,
        [
            partial(forest.save, f"{scratch_dir}/{index}")
            for index, forest in forests.items()
        ],
    )
    rows = [{"forest_no": index, **vars(model)} for index, model in models.items()]
    for row in rows:
        row["binned_trees"] = (
            row["forest"].stored().to_pylist()
            if isinstance(row["forest"], BinnedForest)
            else None
        )
    fitted_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(_FITTED_SCHEMA)))
    )

    # MLlib computes leaf means by subtracting sums, so rounding error can put them just outside the target range.
    def clip_leaf_value(node: Column) -> Column:
        low = col("target_range")[0]
        high = col("target_range")[1]
        return node.withField("leaf_value", clip(node["leaf_value"], low, high))

    joined_df = fitted_df.join(
        read_mllib_forests(spark, scratch_dir, list(forests)), "forest_no", "left"
    )
    trees = transform(
        coalesce("trees", "binned_trees"), lambda tree: transform(tree, clip_leaf_value)
    )
    return joined_df.withColumn("trees", trees).drop("target_range", "binned_trees")


def train_cascades(
    specs: DataFrame, features: DataFrame, settings: ForestSettings = SETTINGS
) -> TrainedCascades:
    """Train the given models level by level, using upstream predictions as inputs to downstream models.

    Models at the same level are fitted concurrently. Specs are collected to the driver, one row per distributed fit.
    """
    spark = features.sparkSession
    specs = checkpoint(specs)
    candidates = sorted(
        specs.where(col("status").isNull()).collect(), key=lambda spec: spec.model_level
    )
    index_by_key = {
        (spec.registry_id, spec.model_id): index
        for index, spec in enumerate(candidates)
    }
    fitted: dict[int, FleetModel] = {}

    def get_feature_columns(spec_rows: list[Row]) -> set[str]:
        return {
            input_spec.input_name
            for spec in spec_rows
            for input_spec in spec.inputs
            if input_spec.feature_pos is not None
        }

    targets = {spec.target for spec in candidates}
    days = features.select(*DAY_KEY, *sorted(get_feature_columns(candidates) | targets))

    def resolve_input_column(spec: Row, input_spec: Row) -> Column:
        if input_spec.feature_pos is not None:
            return col(input_spec.input_name)
        source_index = index_by_key.get((spec.registry_id, input_spec.source_model))
        return (
            col(f"predicted_{source_index}")
            if source_index in fitted and fitted[source_index].forest
            else lit(0.0)
        )

    def build_regression(spec: Row) -> RegressionSpec:
        inputs = [resolve_input_column(spec, input_spec) for input_spec in spec.inputs]
        return RegressionSpec(
            inputs, col(spec.target), scaled=spec.scaler_file is not None
        )

    for _, level in groupby(
        index_by_key.values(), key=lambda index: candidates[index].model_level
    ):
        indices = list(level)
        fitted.update(
            zip(
                indices,
                fit_models(
                    days,
                    [build_regression(candidates[index]) for index in indices],
                    settings,
                ),
            )
        )
        days = with_predictions(
            use_all_cores(days, "obs_date"),
            {f"predicted_{i}": fitted[i] for i in indices},
        )
        days = days.withColumns(
            {f"held_out_{index}": fitted[index].held_out for index in indices}
        )
        unused_columns = (
            get_feature_columns(candidates)
            - get_feature_columns(candidates[len(fitted) :])
            - targets
        )
        days = checkpoint_to_parquet(days.drop(*unused_columns), "level")

    key_rows = [
        dict(zip([*MODEL_KEY, "forest_no"], (*key, index)))
        for key, index in index_by_key.items()
    ]
    key_schema = pa.schema(
        {"registry_id": pa.int64(), "model_id": pa.string(), "forest_no": pa.int32()}
    )
    model_keys = spark.createDataFrame(pa.Table.from_pylist(key_rows, key_schema))
    status = coalesce(
        "status", when(col("trees").isNull(), "too_few").otherwise("trainable")
    )
    models = specs.join(
        model_keys.join(serialize_models(spark, fitted), "forest_no"), MODEL_KEY, "left"
    )
    predictions = _complete_rows(days, fitted).join(model_keys, "forest_no")
    return TrainedCascades(
        models.withColumn("status", status).drop("forest_no"),
        predictions.select(
            *MODEL_KEY, *DAY_KEY, "held_out", "actual", "prediction", "training_mean"
        ),
    )


def _training_statistics(days: DataFrame, models: dict[int, FleetModel]) -> list[Row]:
    """Collect each model's index and training set statistics, listing the target first and then the inputs."""
    if not models:
        return []
    examples = [
        when(~model.held_out, array(model.target, *model.inputs))
        for model in models.values()
    ]
    examples_df = days.select(
        array(*examples).cast("array<array<double>>").alias("examples")
    )
    model_index = get(lit(list(models)), "pos").alias("number")
    exploded = examples_df.select(posexplode("examples")).select(
        model_index, posexplode("col").alias("place", "value")
    )
    center, scale = scaler_aggregates(col("value"))
    aggregates = {
        "center": center,
        "spread": scale,
        "low": F.min("value"),
        "high": F.max("value"),
    }
    column_stats = exploded.groupBy("number", "place").agg(*alias_columns(aggregates))
    return (
        column_stats.groupBy("number")
        .agg(sort_array(collect_list(struct("place", *aggregates))))
        .collect()
    )


def _fit_forests(
    days: DataFrame, models: list[FleetModel], settings: ForestSettings
) -> None:
    """Fit and set each model's forest. Large models share Spark jobs while small ones run concurrently in MLlib."""
    large_models = [model for model in models if model.samples > MAX_MLLIB_ROWS]
    small_models = [model for model in models if model.samples <= MAX_MLLIB_ROWS]

    def build_training_set(model: FleetModel) -> large_forests.TrainingSet:
        train_count = model.samples - settings.test_rows(model.samples)
        return large_forests.TrainingSet(
            model.scaled_inputs(), model.target, ~model.held_out, train_count
        )

    fit_large = partial(
        large_forests.fit_forests,
        days,
        [build_training_set(model) for model in large_models],
        settings,
    )
    fit_small = [
        partial(_fit_with_mllib, days, model, settings) for model in small_models
    ]
    binned_forests, *mllib_forests = run_concurrently(
        days.sparkSession, [fit_large, *fit_small]
    )
    for model, forest in zip(
        large_models + small_models, binned_forests + mllib_forests
    ):
        model.forest = forest


def _fit_with_mllib(
    days: DataFrame, model: FleetModel, settings: ForestSettings
) -> _LazyForestModel:
    # MLlib's sampling depends on partitioning and row order, so make both deterministic. Sorting by target also
    # improves CPU cache locality, since rows with similar targets follow similar paths through the trees.
    num_partitions = math.ceil(
        min(
            model.samples / _MIN_ROWS_PER_TASK,
            math.sqrt(model.samples) / _ROOT_ROWS_PER_TASK,
        )
    )
    train_df = (
        days.where(~model.held_out)
        .select(
            *DAY_KEY,
            model.vector().alias("_inputs"),
            model.target.cast("double").alias("_target"),
        )
        .repartition(num_partitions, *DAY_KEY)
        .sortWithinPartitions("_target", *DAY_KEY)
    )
    regressor = _LazyForestRegressor(
        featuresCol="_inputs",
        labelCol="_target",
        predictionCol="_prediction",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy="all",
    )
    return regressor.fit(train_df)


def _complete_rows(days: DataFrame, fitted: dict[int, FleetModel]) -> DataFrame:
    """Unpivot predictions to one row per trained model and daily row with non-null inputs and target.

    Indexes into flat arrays because the generated code for a struct per model soon exceeds the JVM's size limit.
    """
    models = {index: model for index, model in fitted.items() if model.forest}
    holdout_flags = array(*(f"held_out_{index}" for index in models)).cast(
        "array<boolean>"
    )
    row_arrays = {
        "actual": array(*(model.target for model in models.values())).cast(
            "array<double>"
        ),
        "prediction": array(*(f"predicted_{index}" for index in models)).cast(
            "array<double>"
        ),
    }
    model_arrays = {
        "forest_no": lit(list(models)).cast("array<int>"),
        "training_mean": lit([model.training_mean for model in models.values()]).cast(
            "array<double>"
        ),
    }
    arrays_df = days.select(
        *DAY_KEY, *alias_columns(row_arrays), holdout_flags.alias("flags")
    )
    exploded = arrays_df.select(
        "*", posexplode("flags").alias("place", "held_out")
    ).where(isnotnull("held_out"))
    output_columns = {
        name: get(model_arrays.get(name, name), "place")
        for name in row_arrays | model_arrays
    }
    return exploded.select(*DAY_KEY, "held_out", *alias_columns(output_columns))


def _all_not_null(columns: list[Column]) -> Column:
    return reduce(operator.and_, (column.isNotNull() for column in columns))
