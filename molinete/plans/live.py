"""Registry of live table factories by name, each supplying the static inputs its table needs."""

from __future__ import annotations

from collections.abc import Callable

from molinete.plans.inputs import Inputs
from molinete.streaming.demand import (
    LiveDailyMart,
    LiveDemandTrend,
    LiveKpis,
    LiveLeaderboard,
)
from molinete.streaming.live_table import LiveTable
from molinete.streaming.records import DistinctRecords, FileIngest, LiveRevisions
from molinete.streaming.weather import LiveLocalDemand, LiveSiteWeather
from molinete.warehouse import Warehouse

LIVE_TABLES: dict[str, Callable[[Warehouse, Inputs], LiveTable]] = {
    "fact": lambda warehouse, inputs: FileIngest(warehouse, inputs.central_days()),
    "daily-mart": lambda warehouse, inputs: LiveDailyMart(
        warehouse, inputs.central_days()
    ),
    "kpis": lambda warehouse, inputs: LiveKpis(warehouse, inputs.central_days()),
    "local-demand": lambda warehouse, inputs: LiveLocalDemand(
        warehouse, inputs.weather_sites()
    ),
    "demand-trend": lambda warehouse, _: LiveDemandTrend(warehouse),
    "top-operators": lambda warehouse, _: LiveLeaderboard(warehouse),
    "distinct-records": lambda warehouse, _: DistinctRecords(warehouse),
    "revisions": lambda warehouse, _: LiveRevisions(warehouse),
    "site-weather": lambda warehouse, _: LiveSiteWeather(warehouse),
}
