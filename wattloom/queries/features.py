"""Training data queries: calendar, lag and rolling features, synthetic targets, train/test splits and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import features, holdout
from wattloom.operators.daily import DAY_KEY, missing_as_null
from wattloom.plans import training
from wattloom.runtime import new_scratch_path
from wattloom.sources.tables import read_table
from wattloom.vocabulary import HISTORY_FEATURES


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar columns and a cyclical day-of-week encoding for every archived day."""
    return features.with_calendar_features(
        read_table(spark, data_dir, "site_days").select(DAY_KEY)
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag and rolling features for power, temperature and occupancy per site and day."""
    return features.with_history_features(_days(spark, data_dir)).select(
        *DAY_KEY, *HISTORY_FEATURES
    )


def power_anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each day by how far its total power deviates from the site's 7-day rolling mean."""
    labelled = features.with_anomaly_label(_days(spark, data_dir))
    return labelled.select(
        *DAY_KEY, "week_mean", "week_std", "score", "synthetic_anomaly"
    )


def synthetic_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noise-free CO2, lighting, comfort, setpoint and air quality targets per site and day."""
    targets = features.with_synthetic_targets(_days(spark, data_dir), noisy=False)
    return targets.select(*DAY_KEY, *features.SYNTHETIC_TARGETS)


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of all features and noisy targets."""
    site_days = read_table(spark, data_dir, "site_days")
    return training.build_feature_table(site_days, new_scratch_path(spark, "features"))[
        "features"
    ]


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of each site's days."""
    return holdout.split_per_site(read_table(spark, data_dir, "site_days"))


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each daily value with a scaler fitted only on its site's training days."""
    site_days = read_table(spark, data_dir, "site_days")
    return training.fit_site_scalers(site_days, new_scratch_path(spark, "scalers"))[
        "scaled"
    ]


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_as_null(read_table(spark, data_dir, "site_days"))
