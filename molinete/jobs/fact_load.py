"""Fact table loads, either full or incremental by arrival month."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, RECEIVED_AT
from molinete.errors import LoadRejectedError, EmptyLoadError
from molinete.frames import rename_conflicting_columns
from molinete.functions.days import month_start
from molinete.jobs.reporting import quarantine_rejects
from molinete.jobs.weather import extract_valid_days
from molinete.lookups import Lookup
from molinete.operators import weather
from molinete.operators.cleaning import CleaningOptions, clean_and_count, clean_trips
from molinete.operators.enrichment import with_required_weather
from molinete.operators.weather import CENTRAL_POINT, Point
from molinete.period import Period
from molinete.sources.trip_files import Delivery
from molinete.warehouse import Batch, LoadMode, Table, Warehouse

log = logging.getLogger(__name__)

BATCH_MONTH = "batch_month"


@dataclass(frozen=True)
class LoadOptions:
    weather_period: Period | None = None
    """Date range of the weather data to use. Trips are never filtered by it."""

    cleaning: CleaningOptions = CleaningOptions()
    mode: LoadMode = LoadMode.REPLACE

    def usable_weather(self, weather_days: DataFrame) -> Lookup:
        if self.weather_period:
            weather_days = weather_days.filter(self.weather_period.contains(F.col(DAY)))
        return Lookup.of(weather_days)


@dataclass(frozen=True)
class LoadReport:
    """Row counts after each stage of a load."""

    read: int
    other_province: int
    bad_day: int
    clean: int
    weather_days: int
    written: int


def build_fact_rows(
    trips: DataFrame, weather_days: DataFrame, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Return the rows `load_fact` would write. The result is empty if either input is empty."""
    return with_required_weather(
        clean_trips(trips, options.cleaning), options.usable_weather(weather_days)
    )


def load_fact(
    trips: DataFrame,
    weather_days: DataFrame,
    target: Table,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Clean raw trips, enrich them with daily weather and write them, without a shuffle.

    Raises `EmptyLoadError` and leaves the table unchanged if no trips or no weather days remain.
    """
    weather_lookup = options.usable_weather(weather_days)
    if not weather_lookup.n_rows:
        raise EmptyLoadError(f"no weather for {target.path}")
    cleaned, (n_read, n_other_province, _) = clean_and_count(trips, options.cleaning)
    n_written = target.load(
        with_required_weather(cleaned, weather_lookup), options.mode
    )
    n_invalid_dates = n_read - n_other_province - n_written
    report = LoadReport(
        n_read,
        n_other_province,
        n_invalid_dates,
        n_written,
        weather_lookup.n_rows,
        n_written,
    )
    log.info("loaded %s: %s", target.path, report)
    return report


def load_deliveries(
    delivery: Delivery,
    responses: DataFrame,
    sites: DataFrame,
    warehouse: Warehouse,
    point: Point = CENTRAL_POINT,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load trip files and one location's raw weather responses into the fact table.

    This is the main job. Unreadable inputs are quarantined first, so they are available even if
    the load fails.
    """
    quarantine_rejects("trip files", delivery.rejected(), warehouse.rejected_files)
    weather_days = extract_valid_days(
        weather.filter_responses_by_point(responses, sites, point), warehouse
    )
    return load_fact(delivery.records, weather_days, warehouse.fact, options)


def append_new_months(
    trips: DataFrame,
    weather_days: DataFrame,
    target: Table,
    before: date,
    max_batches: int | None = None,
) -> list[date]:
    """Append arrival months not yet in the table, oldest first, and return the months loaded.

    Each month is recorded in the same commit as its rows, so it is loaded exactly once even if the
    job is interrupted. Loaded months are never reprocessed, so only months that ended prior to
    `before` (usually today) are eligible. Scans skip all other months.
    """
    version = target.version()
    if version.number and BATCH_MONTH not in version.schema.names:
        raise LoadRejectedError(
            f"{target.path} was not loaded by month, so months might come twice"
        )
    weather_lookup = Lookup.of(weather_days)
    if not weather_lookup.n_rows:
        raise EmptyLoadError(f"no weather for {target.path}")
    pending = rename_conflicting_columns(trips, BATCH_MONTH).filter(
        _received_before_filter(trips, before.replace(day=1))
    )
    for start, end in _consecutive_month_ranges(
        date.fromisoformat(batch_id)
        for batch_id in version.batches
        if batch_id[0].isdigit()
    ):
        pending = pending.filter(
            _received_before_filter(trips, start) | ~_received_before_filter(trips, end)
        )
    pending = pending.withColumn(BATCH_MONTH, month_start(F.col(RECEIVED_AT)))
    pending_months = sorted(
        month for (month,) in pending.select(BATCH_MONTH).distinct().collect()
    )
    months = pending_months[:max_batches]
    log.info(
        "loading %d of %d new months into %s",
        len(months),
        len(pending_months),
        target.path,
    )
    if months:
        trips_to_load = pending.filter(
            _received_before_filter(trips, _next_month_start(months[-1]))
        )
        fact_rows = with_required_weather(clean_trips(trips_to_load), weather_lookup)
        batches = [Batch(str(month)) for month in months]
        target.append_each(fact_rows, F.col(BATCH_MONTH).cast("string"), batches)
    return months


def _received_before_filter(trips: DataFrame, cutoff: date) -> Column:
    """Build `received_at < cutoff` in the column's own data type to allow predicate pushdown."""
    ((_, dtype),) = trips.select(RECEIVED_AT).dtypes
    return F.col(RECEIVED_AT) < F.lit(str(cutoff)).cast(dtype)


def _consecutive_month_ranges(months: Iterable[date]) -> Iterable[tuple[date, date]]:
    """Merge consecutive months into half-open [start, end) date ranges."""
    starts = set(months)
    ends = set(map(_next_month_start, starts))
    return zip(sorted(starts - ends), sorted(ends - starts))


def _next_month_start(month: date) -> date:
    return (month + timedelta(31)).replace(day=1)
