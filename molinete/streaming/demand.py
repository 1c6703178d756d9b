"""Running totals over a stream of raw trips, updated incrementally so each record is read once."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    MODE,
    N_ROWS,
    OPERATOR,
    PASSENGERS,
    PROVINCE,
    QUANTITY,
    RAIN,
)
from molinete.functions.days import month_start, parse_day, week_start
from molinete.lookups import Lookup
from molinete.operators import charts, demand, kpis, market, weather
from molinete.operators.series import rolling_mean_by_rows
from molinete.period import Period
from molinete.scratch import checkpoint_with_metrics
from molinete.streaming.live_table import LiveTable
from molinete.warehouse import Batch, Fold, Warehouse

WEEK_START = "week_start"

_SERIES_KEY = (PROVINCE, MODE)
_DAY_KEY = (DAY, *_SERIES_KEY)
_WEEK_KEY = (WEEK_START, OPERATOR)
_MEASURES = (PASSENGERS, N_ROWS)


class LiveDailyMart(LiveTable):
    """Passengers per day, province and mode, with daily rainfall."""

    name = "live_daily_mart"

    def __init__(self, warehouse: Warehouse, weather_days: DataFrame) -> None:
        super().__init__(warehouse)
        self._rain = Lookup.of(weather.conditions(weather_days).select(DAY, RAIN))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_DAY_KEY, QUANTITY)

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        """Reaggregate affected months, keeping a day's rows consistent even if its weather changed.

        A month holds only one row per day, province and mode, regardless of the record count.
        """
        batch_totals = demand.coarse(batch_df, *_DAY_KEY)
        changes, metrics = checkpoint_with_metrics(
            batch_totals, months=F.collect_set(month_start(F.col(DAY)))
        )
        if self.table.exists():
            self.table.update(metrics["months"], partial(self._add_up, changes), batch)
        else:
            self.table.append(self._add_up(changes), batch)

    def _add_up(self, *partial_totals: DataFrame) -> DataFrame:
        return _aggregate_daily_totals(partial_totals).join(
            self._rain.for_join(), DAY, "left"
        )


class LiveDemandTrend(LiveTable):
    """Daily passengers per province and mode, with their rolling mean.

    A late record changes subsequent means, even across months. The table holds only one daily
    series per province and mode, so it is unpartitioned and its means are fully recomputed.
    """

    name = "live_demand_trend"
    day_column = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        return demand.filter_known_mode(stream).select(*_DAY_KEY, QUANTITY)

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        existing_totals = [self.table.read()] if self.table.exists() else []
        totals = _aggregate_daily_totals(
            [demand.coarse(batch_df, *_DAY_KEY), *existing_totals]
        )
        trend = rolling_mean_by_rows(PASSENGERS, _SERIES_KEY)
        self.table.replace(totals.withColumn(charts.TREND, trend), batch)

    def read(self) -> DataFrame:
        total = F.col(PASSENGERS).alias(QUANTITY)
        return self.table.read().select(PROVINCE, MODE, DAY, total, charts.TREND)


class LiveKpis(LiveTable):
    """A single row of KPIs over all records received, with the record count in `n_rows`."""

    name = "live_kpis"
    day_column = None
    regroup = False

    def __init__(self, warehouse: Warehouse, weather_days: DataFrame) -> None:
        super().__init__(warehouse)
        self._conditions = Lookup.of(weather.conditions(weather_days))
        self._sums = warehouse.table(f"{self.name}_sums")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(DAY, OPERATOR, MODE, QUANTITY)

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the KPIs. Daily and operator totals share a table so that they commit atomically."""
        self._sums.merge(
            demand.compute_marginal_totals_from_raw(batch_df),
            Fold((DAY, OPERATOR), _MEASURES),
            batch,
        )
        totals = self._sums.read()
        daily_totals = totals.filter(F.col(DAY).isNotNull())
        n_rows = F.coalesce(daily_totals.agg(F.sum(N_ROWS)).scalar(), F.lit(0))
        kpi_summary = kpis.headline(totals, self._conditions.for_join())
        self.table.replace(kpi_summary.withColumn(N_ROWS, n_rows))


class LiveLeaderboard(LiveTable):
    """The top ten operators per week. Each micro-batch reranks only the weeks it affects."""

    name = "live_top_operators"
    day_column = None

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._sums = warehouse.table(f"{self.name}_sums", WEEK_START)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(DAY, OPERATOR, MODE, QUANTITY)

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        trips_with_week = batch_df.withColumn(
            WEEK_START, week_start(parse_day(F.col(DAY)))
        )
        batch_totals = demand.coarse(trips_with_week, *_WEEK_KEY)
        changes, metrics = checkpoint_with_metrics(
            batch_totals, weeks=F.collect_set(WEEK_START)
        )
        self._sums.merge(changes, Fold(_WEEK_KEY, _MEASURES), batch)
        weeks = metrics["weeks"]
        is_affected_week = (
            F.col(WEEK_START).cast("string").isin([str(week) for week in weeks])
        )
        totals = self._sums.read(Period(min(weeks), max(weeks)) if weeks else None)
        leaderboard = market.build_leaderboard(
            totals.filter(is_affected_week), [WEEK_START]
        )
        if self.table.exists():
            leaderboard = leaderboard.unionByName(
                self.table.read().filter(~is_affected_week)
            )
        self.table.replace(leaderboard)


def _aggregate_daily_totals(partial_totals: Iterable[DataFrame]) -> DataFrame:
    combined = reduce(
        DataFrame.union, [df.select(*_DAY_KEY, *_MEASURES) for df in partial_totals]
    )
    return demand.aggregate_totals(combined, *_DAY_KEY)
