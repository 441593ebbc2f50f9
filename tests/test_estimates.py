"""Tests that approximate and randomized results stay within their bounds and are reproducible."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, month, weekday

from tests.comparing import assert_same_rows, to_records, run_sql
from wattloom.operators import holdout
from wattloom.operators.features import NOISE_STD, build_training_features
from wattloom.queries import features, features_sql, ingest
from wattloom.sources.tables import read_table


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_fleet_coverage_is_close_to_exact_counts(spark, folder):
    exact_sql = """
        SELECT property_name, observed_at::DATE AS obs_date, count(DISTINCT (site_id, entity_id)) AS entities,
            count(DISTINCT site_id) AS sites
        FROM readings WHERE reading IS NOT NULL GROUP BY GROUPING SETS ((1, 2), (1))"""
    expected = {
        (row["property_name"], row["obs_date"]): row
        for row in to_records(run_sql(folder, exact_sql))
    }
    estimates = {
        (row["property_name"], row["obs_date"]): row
        for row in to_records(ingest.approx_fleet_coverage(spark, folder))
    }
    assert estimates.keys() == expected.keys()
    for key, row in expected.items():
        for column in "entities", "sites":
            assert estimates[key][column] == pytest.approx(row[column], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact_sql = """
        SELECT property_name, observed_at::DATE AS obs_date, list(reading) AS readings
        FROM (SELECT DISTINCT * FROM readings WHERE reading IS NOT NULL) GROUP BY ALL"""
    groups = {
        (row["property_name"], row["obs_date"]): np.array(row["readings"])
        for row in to_records(run_sql(folder, exact_sql))
    }
    for row in to_records(ingest.approx_reading_quantiles(spark, folder)):
        values = groups.pop((row["property_name"], row["obs_date"]))
        assert (row["events"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for column, quantile in ("p01", 0.01), ("p50", 0.5), ("p99", 0.99):
            assert row[column] in values
            assert (values < row[column]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[column]).sum() >= (quantile - 0.001) * len(values) - 1
    assert not groups


def test_per_site_split_holds_out_20_percent_regardless_of_row_order(spark, folder):
    split_df = features.holdout_split(spark, folder)
    flags_by_site = defaultdict(list)
    for row in to_records(split_df):
        flags_by_site[row["site_id"], row["site_rows"], row["test_rows"]].append(
            row["held_out"]
        )
    for (_, site_rows, test_rows), flags in flags_by_site.items():
        assert site_rows == len(flags) and test_rows == sum(flags) == math.ceil(
            len(flags) / 5
        )
    assert_same_rows(
        holdout.split_per_site(
            read_table(spark, folder, "site_days").repartition(5, "total_power")
        ),
        split_df,
    )


@pytest.mark.parametrize("period", [weekday, month])
def test_holdout_split_is_unbiased_by_weekday_and_month(spark, sample_dir, period):
    fractions_df = (
        features.holdout_split(spark, sample_dir)
        .groupBy(period("obs_date"))
        .agg(avg(col("held_out").cast("int")))
    )
    assert all(0.15 < fraction < 0.25 for _, fraction in fractions_df.collect())


@pytest.mark.parametrize("rows", [0, 1, 21, 30_001])
def test_fleet_split_holds_out_exactly_20_percent(spark, rows, monkeypatch):
    monkeypatch.setattr(holdout, "_MAX_COLLECTED_KEYS", 3)
    site_days_df = spark.range(rows).selectExpr(
        "id div 100 AS site_id", "date_add(DATE'2025-01-01', int(id % 100)) AS obs_date"
    )
    predicates = [lit(True), lit(False), col("site_id") > 0]
    splits = holdout.split_all_sites(site_days_df, predicates)
    for predicate, count, split in zip(
        predicates, (rows, 0, max(rows - 100, 0)), splits, strict=True
    ):
        assert (
            split.samples,
            site_days_df.where(predicate & split.held_out).count(),
        ) == (count, math.ceil(count / 5))


def test_noise_free_features_match_reference_sql(spark, folder):
    expected = run_sql(folder, features_sql.NOISE_FREE_FEATURES)
    assert_same_rows(
        build_training_features(
            read_table(spark, folder, "site_days"), noisy=False
        ).select(expected.column_names),
        expected,
    )


def test_noise_is_gaussian_independent_and_reproducible(spark, sample_dir):
    site_days_df = read_table(spark, sample_dir, "site_days")
    features_df = features.training_feature_table(spark, sample_dir)
    assert_same_rows(
        build_training_features(site_days_df.repartition(3, "total_power")), features_df
    )

    noisy_pdf, baseline_pdf = (
        df.orderBy("site_id", "obs_date").toArrow().to_pandas()
        for df in (features_df, build_training_features(site_days_df, noisy=False))
    )
    assert noisy_pdf.isna().equals(baseline_pdf.isna())
    noisy_columns = [*NOISE_STD, "synthetic_air_quality"]
    assert noisy_pdf.drop(columns=noisy_columns).equals(
        baseline_pdf.drop(columns=noisy_columns)
    )
    noise = (noisy_pdf[list(NOISE_STD)] - baseline_pdf[list(NOISE_STD)]) / list(
        NOISE_STD.values()
    )
    assert (
        abs(noise["synthetic_co2"].mean()) < 0.1
        and 0.9 < noise["synthetic_co2"].std() < 1.1
    )
    assert noise.abs().max().max() < 7
    assert np.abs(noise.corr().to_numpy() - np.eye(3)).max() < 0.1
    assert noisy_pdf["synthetic_lighting"].dropna().between(0, 1).all()
