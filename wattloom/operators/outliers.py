"""Three-sigma outlier detection on the power columns of the daily table.

Statistics are computed once per site, before any rows are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_remove,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from wattloom.functions.lookups import index_of
from wattloom.functions.numeric import sample_std, snap_to_zero
from wattloom.operators.daily import DAY_KEY, missing_as_null
from wattloom.runtime import prepare_lookup_table
from wattloom.vocabulary import DEVICE_COLUMNS, DEVICE_NAMES, MISSING_SENTINEL

SIGMAS = 3

# Prevents rounding error in the standard deviation from flagging a value that lies exactly on a bound.
_ROUNDING_TOLERANCE = 2e-12


def is_out_of_bounds(value: Column, bounds: Column) -> Column:
    """Return whether a value is strictly outside its bounds. Zero-width bounds never flag a value."""
    return (F.abs(value - bounds["mean"]) > bounds["tolerated"]).eqNullSafe(True)


def flag_outlier_days(days: DataFrame, *, ignore_missing: bool = False) -> DataFrame:
    """Add the arrays ``powers``, ``bounds`` and ``is_outlier``, each with one entry per power column.

    Power columns are those ending in ``_power``. The -1 sentinel is treated as a regular value unless
    ``ignore_missing`` is set. Null means that the site doesn't have the column and is always ignored.
    """
    powers = [
        _mask_missing(col(f"`{name}`"), ignore_missing) for name in _power_columns(days)
    ]
    site_bounds = prepare_lookup_table(
        days.select("site_id", posexplode(array(*powers)).alias("position", "power"))
        .groupBy("site_id", "position")
        .agg(_outlier_bounds(col("power")))
        .groupBy("site_id")
        .agg(
            sort_array(collect_list(struct("position", "bounds")))["bounds"].alias(
                "bounds"
            )
        ),
        entries=size("bounds"),
    )
    bounds = col("bounds")
    flags = [
        is_out_of_bounds(power, bounds[position])
        for position, power in enumerate(powers)
    ]
    return days.join(site_bounds, "site_id").withColumns(
        {"powers": array(*powers), "is_outlier": array(*flags)}
    )


def drop_outlier_days(flagged: DataFrame) -> DataFrame:
    """Drop days with any outlier and recompute ``total_power`` from the non-null device values in ``powers``."""
    return _drop_check_columns(
        flagged.filter(_has_no_outliers()).withColumn(
            "total_power", _sum_device_power()
        )
    )


def flag_outlier_cells(cells: DataFrame, *, ignore_missing: bool = False) -> DataFrame:
    """Return the power cells of a long-format daily table with the tested ``power``, its bounds and ``is_outlier``."""
    join_key = ["site_id", "column_name"]
    powers = cells.filter(col("column_name").endswith("_power"))
    powers = powers.withColumn(
        "power", _mask_missing(col("cell_value"), ignore_missing)
    )
    with_bounds = powers.join(
        powers.groupBy(join_key).agg(_outlier_bounds(col("power"))), join_key
    )
    return with_bounds.select(
        "*",
        "bounds.*",
        is_out_of_bounds(col("power"), col("bounds")).alias("is_outlier"),
    )


def drop_outlier_day_cells(cells: DataFrame, flagged_cells: DataFrame) -> DataFrame:
    """Drop all cells of days with an outlier and recompute ``total_power`` from each site's devices."""
    is_total = col("column_name") == "total_power"
    days = flagged_cells.groupBy(DAY_KEY).agg(
        bool_or("is_outlier").alias("has_outlier"),
        F.sum(when(~is_total, col("power"))).alias("device_total"),
    )
    value = when(is_total, coalesce("device_total", lit(0.0))).otherwise(
        col("cell_value")
    )
    return (
        cells.join(days.filter("NOT has_outlier"), DAY_KEY)
        .withColumn("cell_value", value)
        .select(cells.columns)
    )


def outlier_values(flagged: DataFrame) -> DataFrame:
    """Return every outlier value with its lower and upper bounds."""
    cells = _explode_power_cells(
        flagged.filter(~_has_no_outliers()), "obs_date"
    ).filter("is_outlier")
    return cells.select(*DAY_KEY, "column_name", "power", "lower_bound", "upper_bound")


def column_summary(flagged: DataFrame) -> DataFrame:
    """Return the bounds and the count and percentage of outlier days per site and power column."""
    return cell_summary(_explode_power_cells(flagged))


def cell_summary(flagged_cells: DataFrame) -> DataFrame:
    """Compute :func:`column_summary` for a long-format table."""
    return (
        flagged_cells.groupBy("site_id", "column_name", "lower_bound", "upper_bound")
        .agg(count("*").alias("days"), count_if("is_outlier").alias("outliers"))
        .withColumn("outlier_pct", 100 * col("outliers") / col("days"))
    )


def top_outlier_columns(flagged: DataFrame, limit: int) -> DataFrame:
    """Return each site's columns with the most outliers, breaking ties by table column order."""
    column_order = index_of(_power_columns(flagged), col("column_name"))
    rank = row_number().over(
        Window.partitionBy("site_id").orderBy(desc("outliers"), column_order)
    )
    return (
        column_summary(flagged)
        .filter(col("outliers") > 0)
        .select(
            "site_id", rank.alias("place"), "column_name", "outliers", "outlier_pct"
        )
        .filter(col("place") <= limit)
    )


def compare_cleaning_stats(flagged: DataFrame) -> DataFrame:
    """Return mean, standard deviation and maximum per site and power column, before and after outlier removal."""
    cleaned = when(col("column_name") == "total_power", col("device_total")).otherwise(
        col("power")
    )
    stages = {"before": col("power"), "after": when(col("kept"), cleaned)}
    aggregations = [
        agg_func(value).alias(f"{stage}_{label}")
        for label, agg_func in {"mean": avg, "std": sample_std, "max": F.max}.items()
        for stage, value in stages.items()
    ]
    reduction = try_divide(
        100 * (col("before_std") - col("after_std")), col("before_std")
    )
    return (
        _explode_power_cells(
            flagged.withColumns(
                {"kept": _has_no_outliers(), "device_total": _sum_device_power()}
            ),
            "kept",
            "device_total",
        )
        .groupBy("site_id", "column_name")
        .agg(count_if("is_outlier").alias("outliers"), *aggregations)
        .withColumn("std_reduction_pct", snap_to_zero(reduction))
    )


def compare_missing_value_handling(days: DataFrame) -> DataFrame:
    """Compare each day's outlier result when the -1 sentinel is ignored and when it is treated as a value."""
    baseline = _drop_check_columns(
        flag_outlier_days(days).withColumn("kept_with_marker", _has_no_outliers())
    )
    outlier_count = size(array_remove("is_outlier", False)).alias("outlier_columns")
    return flag_outlier_days(baseline, ignore_missing=True).select(
        *DAY_KEY, outlier_count, _has_no_outliers().alias("kept"), "kept_with_marker"
    )


def device_bounds(days: DataFrame) -> DataFrame:
    """Compute ``bounds`` per site and ``device_name``, ignoring missing values."""
    device_columns = [
        col(column).alias(name) for name, column in zip(DEVICE_NAMES, DEVICE_COLUMNS)
    ]
    powers = (
        missing_as_null(days)
        .unpivot("site_id", device_columns, "device_name", "power")
        .dropna(subset="power")
    )
    return powers.groupBy("site_id", "device_name").agg(_outlier_bounds(col("power")))


def _outlier_bounds(value: Column) -> Column:
    mean = avg(value)
    margin = SIGMAS * sample_std(value)
    return struct(
        (mean - margin).alias("lower_bound"),
        (mean + margin).alias("upper_bound"),
        mean.alias("mean"),
        when(margin > 0, margin * (1 + _ROUNDING_TOLERANCE)).alias("tolerated"),
    ).alias("bounds")


def _explode_power_cells(flagged: DataFrame, *day_columns: str) -> DataFrame:
    """Explode flagged days into one row per day and power column."""
    with_names = flagged.withColumns(
        {"column_name": lit(_power_columns(flagged)), "power": col("powers")}
    )
    cells = inline(arrays_zip("column_name", "power", "bounds", "is_outlier"))
    return with_names.select("site_id", *day_columns, cells).select("*", "bounds.*")


def _drop_check_columns(flagged: DataFrame) -> DataFrame:
    return flagged.drop("powers", "bounds", "is_outlier")


def _has_no_outliers() -> Column:
    return ~array_contains("is_outlier", True)


def _sum_device_power() -> Column:
    device_powers = array_compact(F.slice("powers", 1, size("powers") - 1))
    return aggregate(device_powers, lit(0.0), lambda total, power: total + power)


def _power_columns(days: DataFrame) -> list[str]:
    return [
        *(
            name
            for name in days.columns
            if name.endswith("_power") and name != "total_power"
        ),
        "total_power",
    ]


def _mask_missing(value: Column, ignore_missing: bool) -> Column:
    return when(value != MISSING_SENTINEL, value) if ignore_missing else value
