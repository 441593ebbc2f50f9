"""Features and synthetic targets derived from the daily table, whose missing values must already be null.

Lags and rolling windows count a site's rows, not calendar days: dates without a row are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, when

from wattloom.functions.dates import calendar_columns, cyclical_weekday_columns
from wattloom.functions.display import ANOMALY_THRESHOLD
from wattloom.functions.numeric import clip, gaussian_noise, sample_std, snap_to_zero
from wattloom.operators.daily import DAY_KEY, missing_as_null, value_columns
from wattloom.vocabulary import CUSTOM_COLUMNS, TRAINING_FEATURES

# Number of rows needed to compute a day's history features, including the current row.
HISTORY_ROWS = 8

# Noise standard deviations for the synthetic targets that simulate sensors the buildings lack.
NOISE_STD = {
    "synthetic_co2": 50.0,
    "synthetic_lighting": 0.1,
    "synthetic_hvac_setpoint": 0.5,
}
SYNTHETIC_TARGETS = (
    "synthetic_co2",
    "synthetic_lighting",
    "synthetic_comfort_index",
    "synthetic_hvac_setpoint",
    "synthetic_air_quality",
)


def with_calendar_features(daily_df: DataFrame) -> DataFrame:
    """Add the calendar columns and the cyclical weekday encoding."""
    date = col("obs_date")
    return daily_df.withColumns(calendar_columns(date) | cyclical_weekday_columns(date))


def with_history_features(
    daily_df: DataFrame, partition_key: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Add lag and rolling mean features for power, temperature and occupancy, ordered by date within each key."""
    window = Window.partitionBy(*partition_key).orderBy("obs_date")
    return daily_df.withColumns(
        {
            "power_lag1": lag("total_power", 1).over(window),
            "power_lag7": lag("total_power", 7).over(window),
            "power_rolling_3d": _rolling_mean("total_power", 3, window),
            "power_rolling_7d": _rolling_mean("total_power", 7, window),
            "temp_lag1": lag("kitchen_temperature", 1).over(window),
            "temp_rolling_3d": _rolling_mean("kitchen_temperature", 3, window),
            "occ_lag1": lag("avg_occupancy", 1).over(window),
        }
    )


def with_anomaly_label(daily_df: DataFrame) -> DataFrame:
    """Add an anomaly score and binary label based on total power's deviation from the site's 7-row rolling mean."""
    power = col("total_power")
    window = Window.partitionBy("site_id").orderBy("obs_date")
    mean = _rolling_mean("total_power", 7, window)
    rolling_stats = {
        "week_mean": mean,
        "week_std": when(
            mean.isNotNull(), sample_std(power, window.rowsBetween(-6, 0))
        ),
    }
    score = snap_to_zero(
        clip(F.abs(power - col("week_mean")) / (col("week_std") + 1), 0, 1)
    )
    label = when(score > ANOMALY_THRESHOLD, 1.0).otherwise(0.0)
    return daily_df.withColumns(rolling_stats).withColumns(
        {"score": score, "synthetic_anomaly": label}
    )


def with_synthetic_targets(daily_df: DataFrame, *, noisy: bool) -> DataFrame:
    """Add synthetic CO2, lighting, comfort, setpoint and air quality targets derived from occupancy and climate.

    Each target's noise depends only on the site and date, so results are deterministic across runs.
    """

    def get_noise(target: str) -> Column | float:
        return NOISE_STD[target] * gaussian_noise(target, *DAY_KEY) if noisy else 0.0

    occupancy = col("avg_occupancy")
    temperature_score = 1 - F.abs(col("kitchen_temperature") - 22) / 10
    humidity_score = 1 - F.abs(col("avg_humidity") - 45) / 30
    base_targets = {
        "synthetic_co2": 400 + 600 * occupancy + get_noise("synthetic_co2"),
        "synthetic_lighting": clip(
            0.8 * occupancy + get_noise("synthetic_lighting"), 0, 1
        ),
        "synthetic_comfort_index": clip(
            0.6 * temperature_score + 0.4 * humidity_score, 0, 1
        ),
    }
    setpoint = (
        22
        - 4 * (col("synthetic_comfort_index") - 0.5)
        + get_noise("synthetic_hvac_setpoint")
    )
    co2_score = 1 - (col("synthetic_co2") - 400) / 600
    derived_targets = {
        "synthetic_hvac_setpoint": clip(setpoint, 18, 26),
        "synthetic_air_quality": clip(
            0.5 * co2_score + 0.3 * temperature_score + 0.2 * humidity_score, 0, 1
        ),
    }
    for targets in (base_targets, derived_targets):
        daily_df = daily_df.withColumns(
            {name: snap_to_zero(value) for name, value in targets.items()}
        )
    return daily_df


def build_training_features(site_days: DataFrame, *, noisy: bool = True) -> DataFrame:
    """Build the feature table for all training from a daily table with -1 sentinels, preserving custom columns."""
    extra_names = {*value_columns(site_days), CUSTOM_COLUMNS} - set(TRAINING_FEATURES)
    custom_columns = [name for name in site_days.columns if name in extra_names]
    daily_df = with_anomaly_label(with_history_features(missing_as_null(site_days)))
    return with_synthetic_targets(with_calendar_features(daily_df), noisy=noisy).select(
        *DAY_KEY, *TRAINING_FEATURES, *custom_columns
    )


def feature_names(features: DataFrame) -> list[str]:
    """Return the feature table columns that models can use as inputs or targets."""
    return [name for name, dtype in features.dtypes if dtype in ("double", "int")]


def _rolling_mean(column: str, window_size: int, window: WindowSpec) -> Column:
    frame = window.rowsBetween(1 - window_size, 0)
    return when(count(column).over(frame) == window_size, avg(column).over(frame))
