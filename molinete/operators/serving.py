"""Transform fact rows into serving records for the dashboard."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    JURISDICTION,
    LINE,
    MODE,
    OPERATOR,
    PROVINCE,
    QUANTITY,
    TRIP_COLUMNS,
    TRIP_DIMENSIONS,
    WEEKEND,
)
from molinete.frames import rename_conflicting_columns, with_columns_evaluated_once
from molinete.functions import days, names
from molinete.functions.measures import whole_passengers
from molinete.operators.cleaning import CLEANING_RULES
from molinete.operators.respelling import Rule, normalize_columns

SERVING_RULES: dict[str, Rule] = {
    OPERATOR: names.serve_operator,
    LINE: names.serve_line,
    MODE: names.serve_mode,
    JURISDICTION: names.serve_jurisdiction,
    PROVINCE: names.serve_province,
}


def serve_fact(fact: DataFrame) -> DataFrame:
    """Exclude boat trips, normalize names and locations, and add weekday labels."""
    return with_weekdays(normalize_columns(exclude_boats(fact), SERVING_RULES))


def serve_raw(trips: DataFrame) -> DataFrame:
    """Produce the same eight trip columns as `serve_fact`, directly from raw records."""
    normalized = normalize_columns(
        exclude_boats(trips).select(*TRIP_COLUMNS), compose_rules(TRIP_DIMENSIONS)
    )
    valid_trips = normalized.filter(F.col(DAY).isNotNull())
    return valid_trips.withColumn(QUANTITY, whole_passengers(F.col(QUANTITY)))


def exclude_boats(df: DataFrame) -> DataFrame:
    """Filter out boat trips, which the dashboard does not cover."""
    return df.filter(~names.is_boat(F.col(MODE)))


def compose_rule(column_name: str) -> Rule:
    """Compose a column's cleaning and serving rules to map raw values to display values."""

    def apply_rules(value: Column) -> Column:
        for stage_rules in (CLEANING_RULES, SERVING_RULES):
            value = (
                stage_rules[column_name](value) if column_name in stage_rules else value
            )
        return value

    return apply_rules


def compose_rules(columns: Iterable[str]) -> dict[str, Rule]:
    """Return the composed rule for each trip dimension in `columns`."""
    return {name: compose_rule(name) for name in columns if name in TRIP_DIMENSIONS}


def with_display_names(df: DataFrame) -> DataFrame:
    """Apply the composed rules row by row. For record-level data, `normalize_columns` is cheaper.

    Each rule runs as a separate step because, combined, they would generate a method too large
    for JIT compilation.
    """
    for name, rule in compose_rules(df.columns).items():
        df = with_columns_evaluated_once(df, **{name: rule(F.col(name))})
    return df


def with_weekdays(df: DataFrame) -> DataFrame:
    day = F.col(DAY)
    labels = {
        "dia_semana": days.weekday_name(day),
        "dia_semana_es": days.weekday_label(day),
        WEEKEND: days.is_weekend(day),
    }
    return rename_conflicting_columns(df, *labels).withColumns(labels)
