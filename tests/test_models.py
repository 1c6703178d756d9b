"""Validate the models against dense least squares solutions and held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from molinete.columns import DAY, LINE_KEY, PASSENGERS
from molinete.models import day_effects, line_profiles, ridership, weather_regression
from molinete.operators.weather import get_forecast_conditions
from molinete.plans import catalog, lines
from tests.support import plain
from tests.support.lakes import read_rows, run_sql, table, write_lake
from tests.support.rows import assert_same_rows, frame, to_tuples

LINE_KEY_COLUMNS = list(LINE_KEY)
LINE_DAYS_SCHEMA = (
    "nombre_empresa string, linea string, dia_transporte date, pasajeros bigint"
)
CONDITIONS_SCHEMA = "dia_transporte date, lluvia double, temp_max double"
DAYS = [date(2025, 8, 4) + timedelta(offset) for offset in range(98)]


def line(name, daily_totals, days=DAYS):
    return [("El Sol", name, day, int(total)) for day, total in zip(days, daily_totals)]


@pytest.fixture(scope="module")
def totals(medium_lake):
    query = f"""
        SELECT nombre_empresa, linea, dia_transporte, sum(cantidad)::BIGINT AS pasajeros,
            bool_or(counted) AS counted
        FROM ({catalog.sql("served_trips")}) GROUP BY ALL"""
    return run_sql(medium_lake, query).to_pandas()


def compute_dense_index(rows):
    """Compute the demand index with day and line dummy variables. All days must be connected."""
    positive_rows = [row for row in rows if row[3] > 0]
    day_dummies = pd.get_dummies([row[2] for row in positive_rows], dtype=float)
    design = np.hstack(
        [day_dummies, pd.get_dummies([row[1] for row in positive_rows], dtype=float)]
    )
    effects = np.linalg.lstsq(design, np.log([row[3] for row in positive_rows]))[0][
        : day_dummies.shape[1]
    ]
    levels = 100 * np.exp(effects - effects.mean())
    return [
        (day, int(day_dummies[day].sum()), level)
        for day, level in zip(day_dummies, levels)
    ]


@pytest.mark.parametrize("max_matrix_days", [day_effects.MAX_MATRIX_DAYS, 0])
def test_demand_index_matches_least_squares(max_matrix_days):
    rng = np.random.default_rng(7)
    connected = [
        *line("early", rng.integers(1, 99, 4)),
        *line("late", rng.integers(1, 9999, 4), DAYS[3:]),
        *line("patchy", [5, 0, 9, -4, 0, 0, 0, 0]),
    ]
    disjoint = line("apart", [10, 40], DAYS[50:])
    singleton = line("alone", [3], DAYS[90:])
    index_df = day_effects.compute_demand_index(
        frame(LINE_DAYS_SCHEMA, connected + disjoint + singleton), max_matrix_days
    )
    assert_same_rows(
        index_df,
        [
            row
            for component in (connected, disjoint, singleton)
            for row in compute_dense_index(component)
        ],
    )


def test_demand_index_is_flat_for_constant_ridership():
    constant_rows = [
        row
        for size in range(1, 40)
        for row in line(str(size), [size**5] * 30, DAYS[size:])
    ]
    levels = (
        day_effects.compute_demand_index(frame(LINE_DAYS_SCHEMA, constant_rows))
        .toPandas()
        .demand_level
    )
    assert list(levels) == pytest.approx([100] * 68)


def test_demand_index_handles_skewed_line_counts_per_day(spark):
    many_lines_df = spark.range(600_000).selectExpr(
        "'El Sol'",
        "string(id div 3)",
        f"date_add(date'{DAYS[0]}', int(id % 3))",
        "(id div 3 + 1) * (id % 3 + 1)",
    )
    line_days_df = frame(LINE_DAYS_SCHEMA, line("0", [4], DAYS[3:])).union(
        many_lines_df
    )
    expected = [
        (day, n_lines, 100 * factor / 24**0.25)
        for day, n_lines, factor in zip(DAYS, [200_000] * 3 + [1], [1, 2, 3, 4])
    ]
    assert_same_rows(day_effects.compute_demand_index(line_days_df), expected)


def test_demand_index_has_zero_mean_residual_per_day(spark, medium_lake, totals):
    index_pdf = lines.demand_index(spark, medium_lake).toPandas()
    joined_pdf = totals[totals.pasajeros > 0].merge(index_pdf, on=DAY, how="outer")
    joined_pdf["rest"] = np.log(joined_pdf.pasajeros / joined_pdf.demand_level)
    joined_pdf["rest"] -= joined_pdf.groupby(LINE_KEY_COLUMNS).rest.transform("mean")
    day_groups = joined_pdf.groupby(DAY)
    assert day_groups.rest.mean().abs().max() < 1e-9
    assert (day_groups.rest.count() == day_groups.n_lines.first()).all()


def test_line_regressions_match_least_squares():
    rng = np.random.default_rng(8)
    rain = rng.choice([0.0, 2.5], len(DAYS))
    temp_max = rng.integers(100, 350, len(DAYS)) / 10
    is_rainy = rain > 0
    is_weekend = np.array([day.weekday() >= 5 for day in DAYS])
    passengers = rng.normal(
        10**6 - 90 * is_rainy + 7 * temp_max - 400 * is_weekend, 30
    ).astype(int)
    design = np.column_stack([np.ones(len(DAYS)), is_rainy, temp_max, is_weekend])
    masks = {
        "always": temp_max > 0,
        "workdays": ~is_weekend,
        "collinear": is_rainy == is_weekend,
    }

    def fit_ols(mask, n_terms):
        coefficients, (rss,), *_ = np.linalg.lstsq(
            design[mask, :n_terms], passengers[mask]
        )
        r2 = 1 - rss / passengers[mask].var() / mask.sum()
        return [int(mask.sum()), *coefficients, *[None] * (4 - n_terms), r2]

    rows = [*line("flat", [5] * 98), *line("brief", range(29))]
    for name, mask in masks.items():
        rows += line(name, passengers[mask], np.array(DAYS)[mask])
    conditions_df = frame(CONDITIONS_SCHEMA, zip(DAYS, rain, temp_max))
    assert_same_rows(
        weather_regression.fit_line_regressions(
            frame(LINE_DAYS_SCHEMA, rows), conditions_df, min_days=30
        ),
        [
            ("El Sol", "always", *fit_ols(masks["always"], 4)),
            ("El Sol", "workdays", *fit_ols(masks["workdays"], 3)),
            ("El Sol", "collinear", int(masks["collinear"].sum()), *[None] * 5),
            ("El Sol", "flat", 98, 5.0, 0.0, 0.0, 0.0, None),
        ],
        tolerance=1e-7,
    )


def test_regression_fits_every_line_with_enough_weather_data(
    spark, medium_lake, totals
):
    weather_pdf = (
        run_sql(medium_lake, catalog.sql("weather_daily")).to_pandas().dropna()
    )
    line_groups = totals.merge(weather_pdf, on=DAY).groupby(LINE_KEY_COLUMNS)
    fits = lines.line_weather_regression(spark, medium_lake).fillna(0.0).collect()
    assert len(fits) == (line_groups.size() >= 60).sum()
    for fit in fits:
        line_pdf = line_groups.get_group(fit[:2])
        is_weekend = [day.weekday() >= 5 for day in line_pdf[DAY]]
        design = np.c_[
            np.ones(len(line_pdf)),
            line_pdf.precipitacion_total > 0,
            line_pdf.temp_max,
            is_weekend,
        ]
        expected_coefficients = np.linalg.lstsq(design, line_pdf.pasajeros)[0]
        np.testing.assert_allclose(
            design @ fit[3:7], design @ expected_coefficients, atol=1e-6
        )


def test_clusters_converge_and_beat_quartile_baseline(spark, medium_lake, totals):
    with_weekday_pdf = totals.assign(weekday=[day.weekday() for day in totals[DAY]])
    means = with_weekday_pdf.pivot_table(
        PASSENGERS, LINE_KEY_COLUMNS, "weekday", fill_value=0
    )
    means = means[
        (totals.groupby(LINE_KEY_COLUMNS).size() >= 28) & (means.sum(axis=1) > 0)
    ]
    profiles = means.div(means.sum(axis=1), axis=0)
    clusters_pdf = (
        lines.line_profile_clusters(spark, medium_lake)
        .toPandas()
        .set_index(LINE_KEY_COLUMNS)
        .sort_index()
    )
    assert clusters_pdf.index.equals(profiles.index)
    np.testing.assert_allclose(clusters_pdf.weekend_share, profiles[5] + profiles[6])

    def compute_inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = profiles.groupby(clusters_pdf.cluster_no).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_no).mean() >= 0.98
    quartiles = pd.qcut(
        clusters_pdf.weekend_share.rank(method="first"), 4, labels=False
    )
    assert compute_inertia(clusters_pdf.cluster_no) <= compute_inertia(quartiles)


def test_identical_profiles_share_cluster_with_fewer_lines_than_clusters():
    weeks = {"a": [1] * 7, "b": [2] * 7, "school": [5] * 5 + [0] * 2, "idle": [0] * 7}
    line_days_df = frame(
        LINE_DAYS_SCHEMA,
        [row for name, week in weeks.items() for row in line(name, week * 4)],
    )
    clusters_df = line_profiles.cluster_profiles(
        line_profiles.compute_weekly_profiles(line_days_df)
    )
    cluster_by_line = dict(to_tuples(clusters_df.select("linea", "cluster_no")))
    assert "idle" not in cluster_by_line
    assert cluster_by_line["a"] == cluster_by_line["b"] != cluster_by_line["school"]


def assert_beats_mean_baseline(
    predictions_pdf, test_pdf, train_pdf, min_days, max_error_ratio
):
    baseline_pdf = (
        train_pdf.groupby(LINE_KEY_COLUMNS)
        .pasajeros.agg(usual="mean", n_days="size")
        .reset_index()
    )
    test_pdf = test_pdf.merge(
        baseline_pdf[baseline_pdf.n_days >= min_days], on=LINE_KEY_COLUMNS
    )
    joined_pdf = predictions_pdf.merge(
        test_pdf, on=[*LINE_KEY_COLUMNS, DAY], validate="1:1"
    )
    assert len(joined_pdf) == len(test_pdf) == len(predictions_pdf)
    assert np.isfinite(joined_pdf.predicted).all() and (joined_pdf.predicted >= 0).all()
    labeled_pdf = joined_pdf.dropna(subset="actual")
    assert (labeled_pdf.actual == labeled_pdf.pasajeros).all()
    errors = (
        labeled_pdf[["predicted", "usual"]].sub(labeled_pdf.actual, axis=0).abs().sum()
    )
    assert errors.predicted <= max_error_ratio * errors.usual
    return joined_pdf


def test_forecast_beats_mean_baseline_on_holdout_weeks(spark, medium_lake, totals):
    is_holdout = totals[DAY] > totals[DAY].max() - timedelta(28)
    predictions_pdf = lines.demand_forecast(spark, medium_lake).toPandas()
    assert_beats_mean_baseline(
        predictions_pdf, totals[is_holdout], totals[~is_holdout], 56, 0.9
    )


def test_imputation_beats_mean_baseline_on_masked_days(spark, medium_lake, totals):
    sampling_key = (
        pd.to_datetime(totals[DAY]).dt.dayofyear + totals.nombre_empresa.str.len()
    )
    is_unknown = ~totals.counted | (sampling_key % 20 == 0)
    estimates_pdf = lines.missing_passenger_estimates(spark, medium_lake).toPandas()
    joined_pdf = assert_beats_mean_baseline(
        estimates_pdf, totals[is_unknown], totals[~is_unknown], 28, 0.75
    )
    assert (
        list(joined_pdf.kind == "hidden")
        == list(joined_pdf.counted)
        == list(joined_pdf.actual.notna())
    )


def test_backtest_does_not_leak_holdout_data():
    history = list(np.random.default_rng(9).integers(-50, 200, 70))

    def run_backtest(holdout):
        line_days_df = frame(
            LINE_DAYS_SCHEMA,
            line("1", history + holdout) + line("idle", [0] * 70 + holdout),
        )
        return ridership.backtest(line_days_df, frame(CONDITIONS_SCHEMA, [])).drop(
            "actual"
        )

    assert_same_rows(run_backtest([0] * 28), run_backtest([10**6] * 28), tolerance=0)


def test_outlook_extends_weekly_pattern_of_active_lines():
    week = [100, 100, 100, 100, 100, 50, 20]
    rows = line("running", [9000, *(week * 14)[1:]]) + line("closed", week * 9)
    outlook_df = ridership.forecast(
        frame(LINE_DAYS_SCHEMA, rows), frame(CONDITIONS_SCHEMA, [])
    )
    forecast_days = [DAYS[-1] + timedelta(offset) for offset in range(1, 29)]
    expected = [
        ("El Sol", "running", day, float(total))
        for day, total in zip(forecast_days, week * 4)
    ]
    assert_same_rows(outlook_df, expected, tolerance=0.02)


def test_outlook_horizon_ignores_mistyped_year(spark, odd_lake):
    trips = read_rows(odd_lake, "trips")
    *_, last_valid_day, mistyped_day = sorted(
        {plain.day(record[DAY]) for record in trips} - {None}
    )
    forecast_days = {
        day for (day,) in to_tuples(lines.demand_outlook(spark, odd_lake).select(DAY))
    }
    assert mistyped_day.year == 9999
    assert forecast_days == {
        last_valid_day + timedelta(offset) for offset in range(1, 29)
    }


@pytest.mark.parametrize("received_at", [datetime(2025, 2, 6), datetime(2026, 2, 6)])
def test_outlook_ignores_record_with_outlier_date(
    spark, data_dir, tmp_path, received_at
):
    small_lake = data_dir / "sf0.001"
    tables = {
        name: read_rows(small_lake, name)
        for name in ("trips", "weather_docs", "weather_forecasts")
    }
    tables["trips"].append(
        {**tables["trips"][0], DAY: "05/02/2026", "received_at": received_at}
    )
    outlook_rows = to_tuples(
        lines.demand_outlook(spark, write_lake(tmp_path, **tables))
    )
    assert len(outlook_rows) > 10 * 28
    assert_same_rows(outlook_rows, lines.demand_outlook(spark, str(small_lake)))


def test_outlook_uses_latest_weather_forecast_as_of_cutoff():
    day = date(2025, 1, 8)
    noon = datetime(2025, 1, 6, 12)
    forecasts = [
        (9, datetime(2025, 1, 5), day, 10.0, 1.0),
        (1, noon, day, 20.0, 2.0),
        (2, noon, day, 30.0, float("nan")),
        (3, datetime(2025, 1, 7), day, 40.0, 4.0),
        (4, datetime(2025, 1, 5), noon.date(), 50.0, 5.0),
    ]
    conditions_df = get_forecast_conditions(
        table("weather_forecasts", *forecasts), F.lit(noon.date())
    )
    assert to_tuples(conditions_df) == [(day, 2.0, 30.0)]
