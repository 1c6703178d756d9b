"""Clean raw trip records into fact table rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    JURISDICTION,
    MUNICIPALITY,
    N_ROWS,
    PROVINCE,
    PROVISIONAL,
    QUANTITY,
    TRIP_COLUMNS,
)
from molinete.errors import InvalidInputError
from molinete.frames import with_columns_evaluated_once
from molinete.functions import names
from molinete.functions.days import parse_day
from molinete.functions.measures import whole_passengers
from molinete.operators.respelling import COLUMN, SPELLING, Rule, ValueCounts

CLEANING_RULES: dict[str, Rule] = {
    DAY: parse_day,
    JURISDICTION: names.clean_jurisdiction,
    PROVINCE: names.clean_province,
    MUNICIPALITY: names.clean_municipality,
}

_MAX_PUSHDOWN_VALUES = 500


@dataclass(frozen=True)
class CleaningOptions:
    """Configuration for a cleaning run."""

    province: str | None = None
    """Keep only this province (case-insensitive). Aliases like 'C.A.B.A' are not normalized yet."""

    other_day_formats: Sequence[str] = ()
    """Datetime patterns to accept besides d/M/yyyy."""

    def rules(self) -> dict[str, Rule]:
        return {
            **CLEANING_RULES,
            DAY: partial(parse_day, other_formats=self.other_day_formats),
        }

    def keeps_province(self, cleaned: Column) -> Column:
        return (
            F.upper(cleaned) == F.upper(F.lit(self.province))
            if self.province
            else F.lit(True)
        )


class CleaningCounts(NamedTuple):
    """The number of records read, and the number each filter would drop independently."""

    read: int
    other_province: int
    bad_day: int


def clean_trips(
    raw: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Parse dates, fill and normalize places, make counts integers and drop the provisional flag.

    Records without a valid date are dropped. Duplicates and extra columns are preserved.
    """
    return _apply_cleaning(raw, options)[0]


def clean_and_count(
    raw: DataFrame, options: CleaningOptions = CleaningOptions()
) -> tuple[DataFrame, CleaningCounts]:
    """Like `clean_trips`, but also return record counts, reusing value counts to avoid a scan."""
    cleaned, value_counts = _apply_cleaning(raw, options)
    is_day_column = F.col(COLUMN) == DAY
    is_invalid_day = F.when(
        is_day_column, options.rules()[DAY](F.col(SPELLING)).isNull()
    )
    aggregates = [
        F.coalesce(F.sum(F.when(condition, F.col(N_ROWS))), F.lit(0))
        for condition in (is_day_column, _is_excluded_province(options), is_invalid_day)
    ]
    return cleaned, CleaningCounts(*value_counts.counts.agg(*aggregates).first())


def _apply_cleaning(
    raw: DataFrame, options: CleaningOptions
) -> tuple[DataFrame, ValueCounts]:
    df = standardize_columns(raw).drop(PROVISIONAL)
    rules = options.rules()
    value_counts = ValueCounts.of(df, rules)
    if options.province:
        df = _prefilter_provinces(df, value_counts, options)
    df = value_counts.apply(df, rules)
    filtered = df.filter(
        F.col(DAY).isNotNull() & options.keeps_province(F.col(PROVINCE))
    )
    return (
        filtered.withColumn(QUANTITY, whole_passengers(F.col(QUANTITY))),
        value_counts,
    )


def _prefilter_provinces(
    raw: DataFrame, value_counts: ValueCounts, options: CleaningOptions
) -> DataFrame:
    """Push down a filter on common raw values of excluded provinces. Rare ones are dropped later."""
    excluded = value_counts.counts.filter(
        _is_excluded_province(options) & (F.length(SPELLING) < 100)
    )
    common_values = [
        row[SPELLING]
        for row in excluded.orderBy(F.desc(N_ROWS)).take(_MAX_PUSHDOWN_VALUES)
    ]
    return raw.filter(
        F.isnull(PROVINCE) | ~F.col(PROVINCE).cast("string").isin(common_values)
    )


def _is_excluded_province(options: CleaningOptions) -> Column:
    cleaned = names.clean_province(F.col(SPELLING))
    return (F.col(COLUMN) == PROVINCE) & ~options.keeps_province(cleaned)


def filter_earliest_days(raw: DataFrame, n_days: int) -> DataFrame:
    """Return the raw records for the earliest `n_days` valid dates.

    Filters on the raw date strings to allow predicate pushdown. Each date has at most four.
    """
    parsed_days = with_columns_evaluated_once(
        raw.select(DAY).distinct(), day=parse_day(F.col(DAY))
    ).dropna()
    earliest_days = (
        parsed_days.groupBy("day").agg(F.collect_list(DAY)).orderBy("day").take(n_days)
    )
    return raw.filter(
        F.col(DAY).isin([value for _, values in earliest_days for value in values])
    )


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Lowercase column names and add missing trip columns as null. The day column is required."""
    columns = [name.lower() for name in raw.columns]
    if len(set(columns)) < len(columns):
        raise InvalidInputError(f"column names differ only in case: {raw.columns}")
    if DAY not in columns:
        raise InvalidInputError(f"no column {DAY} among {raw.columns}")
    missing = {
        name: F.lit(None).cast("string") for name in TRIP_COLUMNS if name not in columns
    }
    return raw.toDF(*columns).withColumns(missing)
