"""Tests that predicate pushdown lets a backfill skip records that already have weather data."""

import re
from datetime import date

from molinete.columns import DAY, WEATHER_COLUMNS
from molinete.operators.enrichment import find_backfill_days
from molinete.warehouse import schemas
from tests.support.rows import assert_same_rows, frame, get_physical_plan


def test_null_weather_filters_are_pushed_down_to_scan(warehouse):
    schema = f"{DAY} date, {schemas.WEATHER}"
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    weather_values = [
        (None, None, None, None),
        (None, None, None, 0.0),
        (float("nan"), None, None, None),
    ]
    warehouse.fact.load(
        frame(schema, [(day, *values) for day, values in zip(days, weather_values)] * 2)
    )
    weather_df = frame(schema, [(day, 9.0, 9.0, 9.0, 0.0) for day in days])
    backfill_days_df = find_backfill_days(warehouse.fact.read(), weather_df)
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(backfill_days_df)
    )
    assert all(f"IsNull({name})" in pushed_filters for name in WEATHER_COLUMNS)
    assert_same_rows(backfill_days_df.select(DAY), [(days[0],)])
