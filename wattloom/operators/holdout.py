"""Split daily rows into training and holdout sets, fit scalers on the training set and compute holdout metrics."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    lit,
    posexplode,
    shiftright,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from wattloom.functions.numeric import shuffle_key, snap_to_zero
from wattloom.kernels.site_training import ForestSettings
from wattloom.operators.daily import DAY_KEY, value_columns
from wattloom.vocabulary import MISSING_SENTINEL

SETTINGS = ForestSettings()

_BUCKET_BITS = 10
_MAX_COLLECTED_KEYS = 10_000


@dataclass(frozen=True)
class HoldoutSplit:
    """The selected row count, and a predicate that is true for holdout rows and null for unselected rows."""

    samples: int
    held_out: Column


def day_shuffle_key() -> Column:
    """Return a pseudorandom sort key derived only from site and date. The days that sort first are held out."""
    return shuffle_key("holdout", *DAY_KEY).alias("shuffle_key")


def split_per_site(days: DataFrame) -> DataFrame:
    """Hold out a random 20% (rounded up) of each site's days."""
    site_window = Window.partitionBy("site_id")
    site_rows = F.count("*").over(site_window)
    test_rows = ceil(site_rows / SETTINGS.hold_out_one_in)
    held_out = (
        F.row_number().over(site_window.orderBy(day_shuffle_key(), "obs_date"))
        <= test_rows
    )
    return days.select(
        *DAY_KEY,
        held_out.alias("held_out"),
        site_rows.alias("site_rows"),
        test_rows.alias("test_rows"),
    )


def split_all_sites(
    days: DataFrame, selections: list[Column], settings: ForestSettings = SETTINGS
) -> list[HoldoutSplit]:
    """Randomly hold out exactly 20% (rounded up) of the days matching each selection, without a global sort.

    Uses radix selection: histograms over progressively longer prefixes of the shuffle key locate the holdout
    cutoff. Each scan is shared by all selections.
    """
    sort_key = struct(day_shuffle_key(), *DAY_KEY)
    flags = posexplode(array(*selections)).alias("selection", "selected")
    candidates = days.select(sort_key.alias("day"), flags).filter("selected")
    sample_counts, cutoff_ranks = Counter(), {}
    for shift in range(64 - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = shiftright("day.shuffle_key", shift)
        histograms = sorted(candidates.groupBy("selection", bucket).count().collect())
        if not sample_counts:
            for selection, _, bucket_size in histograms:
                sample_counts[selection] += bucket_size
            cutoff_ranks = {
                selection: settings.test_rows(count)
                for selection, count in sample_counts.items()
            }
        cutoff_buckets, candidate_count = {}, 0
        for selection, bucket_id, bucket_size in histograms:
            if selection in cutoff_buckets:
                continue
            if cutoff_ranks[selection] > bucket_size:
                cutoff_ranks[selection] -= bucket_size
            else:
                cutoff_buckets[selection], candidate_count = (
                    bucket_id,
                    candidate_count + bucket_size,
                )
        cutoff_bucket = lit([cutoff_buckets.get(i, 0) for i in range(len(selections))])[
            col("selection")
        ]
        candidates = candidates.filter(bucket == cutoff_bucket)
        if candidate_count <= _MAX_COLLECTED_KEYS:
            break

    splits = [HoldoutSplit(0, lit(None).cast("boolean"))] * len(selections)
    for selection, keys in (
        candidates.groupBy("selection").agg(collect_list("day")).collect()
    ):
        cutoff = struct(*map(lit, sorted(keys)[cutoff_ranks[selection] - 1])).cast(
            candidates.schema["day"].dataType
        )
        # Keep the sort key outside when() so it is evaluated once per row for all selections.
        splits[selection] = HoldoutSplit(
            sample_counts[selection], sort_key <= when(selections[selection], cutoff)
        )
    return splits


def scaler_aggregates(value: Column) -> tuple[Column, Column]:
    """Return standard scaler aggregates: the mean and population standard deviation (1 if all values are equal)."""
    return avg(value), when(F.min(value) == F.max(value), 1.0).otherwise(
        stddev_pop(value)
    )


def unpivot_non_null_values(days: DataFrame) -> DataFrame:
    """Unpivot to one row per site, date and non-missing value.

    Every fifth day of each site is held out, starting with the first.
    """
    row_number = F.row_number().over(Window.partitionBy("site_id").orderBy("obs_date"))
    return (
        days.withColumn("held_out", row_number % SETTINGS.hold_out_one_in == 1)
        .unpivot([*DAY_KEY, "held_out"], value_columns(days), "column_name", "value")
        .filter(col("value") != MISSING_SENTINEL)
    )


def fit_scalers(values: DataFrame) -> DataFrame:
    """Compute the center and spread per site and column from the training rows of :func:`unpivot_non_null_values`."""
    center, spread = scaler_aggregates(col("value"))
    train_df = values.filter(~col("held_out"))
    return train_df.groupBy("site_id", "column_name").agg(
        center.alias("center"), spread.alias("spread")
    )


def apply_scalers(values: DataFrame, scalers: DataFrame) -> DataFrame:
    """Standardize both training and holdout values. The result is null where no scaler matches."""
    scaled = snap_to_zero((col("value") - col("center")) / col("spread"))
    return values.join(scalers, ["site_id", "column_name"], "left").select(
        *DAY_KEY, "column_name", "held_out", "center", "spread", scaled.alias("scaled")
    )


def regression_metrics() -> dict[str, Column]:
    """Return ``r2`` and ``mae`` aggregate expressions comparing ``prediction`` with ``actual``.

    For a constant target, R-squared is 1 if every prediction is exact and 0 otherwise.
    """
    error = col("prediction") - col("actual")
    constant_r2 = (F.max(F.abs(error)) == 0).cast("double")
    r2 = 1 - try_divide(avg(error * error), var_pop("actual"))
    return {
        "r2": when(F.min("actual") == F.max("actual"), constant_r2).otherwise(r2),
        "mae": avg(F.abs(error)),
    }
