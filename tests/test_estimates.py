"""Tests that sketch, sampling and bootstrap estimates stay within their stated error bounds."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from molinete.operators.estimates import (
    QUANTILES,
    bootstrap_rain_impact_intervals,
    sample_values,
)
from molinete.plans import catalog, estimates, weather_effects
from tests.support.lakes import run_sql
from tests.support.rows import frame, to_tuples


@pytest.fixture(scope="module", params=["odd_lake", "medium_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rain_groups(lake):
    trips_pdf = run_sql(lake, catalog.sql("rain_labelled_trips")).to_pandas()
    return dict(list(trips_pdf.groupby(["tipo_transporte", "clima"]).cantidad))


def test_approx_active_lines_are_within_five_percent(spark, lake):
    query = f"""
        SELECT provincia, month_start, count(*), count(DISTINCT nombre_empresa),
            count(DISTINCT (nombre_empresa, linea))
        FROM ({catalog.sql("served_trips")}) GROUP BY provincia, ROLLUP (month_start)"""
    exact = {row[:2]: row[2:] for row in to_tuples(run_sql(lake, query))}
    actual = {
        row[:2]: row[2:]
        for row in to_tuples(estimates.approx_active_lines(spark, lake))
    }
    assert actual.keys() == exact.keys()
    for key, (n_rows, *distinct_counts) in exact.items():
        assert actual[key][0] == n_rows
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, lake, rain_groups):
    actual = estimates.approx_passenger_quantiles(spark, lake).collect()
    assert len(actual) == len(rain_groups)
    for row in actual:
        values = rain_groups[row[:2]]
        assert row.n_rows == len(values)
        for name, probability in QUANTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).mean() <= probability + 0.005
            assert (values <= row[name]).mean() >= probability - 0.005


def test_sample_means_are_close_to_population_means(spark, lake, rain_groups):
    actual = estimates.sampled_rain_by_mode(spark, lake).collect()
    assert len(actual) == len(rain_groups)
    for row in actual:
        values = rain_groups[row[:2]]
        assert (row.n_rows, row.n_sampled) == (len(values), min(len(values), 5000))
        tolerance = 5 * values.std(ddof=0) / 5000**0.5 if len(values) > 5000 else 1e-6
        assert row.cantidad == pytest.approx(values.mean(), abs=tolerance)


def test_sampling_is_unbiased_for_duplicates_and_independent_of_partitioning(spark):
    value = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(60_000).select(
        "id", F.lit("all").alias("group"), value.alias("value")
    )
    baseline, repartitioned, reseeded = (
        sample_values(input_df, ["group"], "value", "id", 3000, seed).first().sample
        for input_df, seed in ((df, 1), (df.repartition(5), 1), (df, 2))
    )
    assert baseline == repartitioned != reseeded
    assert baseline.count(-1) == pytest.approx(1000, abs=130)
    assert len(set(baseline)) == 3000 - baseline.count(-1) + 1


def test_confidence_intervals_match_larger_reference_bootstrap(spark, lake):
    mart_pdf = run_sql(lake, catalog.sql("daily_mart")).to_pandas()
    daily_pdf = mart_pdf.groupby(
        ["provincia", "dia_transporte", "lluvia"], as_index=False
    ).pasajeros.sum()
    actual = {
        row[0]: row[1:]
        for row in to_tuples(weather_effects.rain_impact_interval(spark, lake))
    }
    day_counts = pd.crosstab(daily_pdf.provincia, daily_pdf.lluvia > 0)
    assert set(actual) == set(day_counts.index[day_counts.min(axis=1) >= 20])
    rng = np.random.default_rng(10)
    for province, (impact, *interval) in actual.items():
        group = daily_pdf[daily_pdf.provincia == province]
        wet, dry = group.pasajeros[group.lluvia > 0], group.pasajeros[group.lluvia == 0]
        means = [
            rng.choice(values, (10_000, len(values))).mean(axis=1)
            for values in (wet, dry)
        ]
        low, high = np.percentile(100 * (means[0] / means[1] - 1), [2.5, 97.5])
        assert impact == pytest.approx(100 * (wet.mean() / dry.mean() - 1))
        assert interval == pytest.approx([low, high], abs=0.15 * (high - low))


def test_confidence_interval_is_stable_with_single_outlier():
    """The outlier is drawn at least four times in 1.7% of resamples, and three times in 6%."""
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(80)]
    demand_df = frame(
        "provincia string, dia_transporte date, pasajeros bigint, n_rows bigint",
        [
            (str(i), day, 4100 if day == days[0] else 100, 1)
            for i in range(60)
            for day in days
        ],
    )
    rain_df = frame(
        "dia_transporte date, lluvia double", zip(days, [1.0] * 40 + [0.0] * 40)
    )
    intervals_df = bootstrap_rain_impact_intervals(demand_df, rain_df).drop("provincia")
    assert to_tuples(intervals_df) == [(100, 0, 300)] * 60
