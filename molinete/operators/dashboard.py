"""Build all dashboard panels for a single selection or a batch of selections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    MODE,
    OPERATOR,
    PASSENGERS,
    QUANTITY,
    RAIN,
    RAIN_LABEL,
    SHARE,
    TEMP_MAX,
)
from molinete.functions.days import WEEKDAY_COLUMNS
from molinete.lookups import Lookup
from molinete.operators import charts, kpis, market
from molinete.operators.cards import build_kpi_cards
from molinete.operators.demand import group_by_grouping_sets, sums, aggregate_totals
from molinete.operators.kpis import HeatRule
from molinete.operators.ranking import RANKING
from molinete.operators.selection import (
    AREA_KEY,
    Selection,
    join_selections,
    build_view_options,
    normalize_view_selections,
)
from molinete.scratch import checkpoint, checkpoint_with_metrics

_DAY_AND_MODE = (DAY, RAIN, TEMP_MAX, MODE)
# Aggregates with at most this many rows are coalesced to one partition to avoid per-panel shuffles.
_SUMS_PER_TASK = 50_000


@dataclass(frozen=True)
class Dashboard:
    """A chart-ready DataFrame for each panel."""

    kpi: DataFrame
    trend: DataFrame
    rain: DataFrame
    week: DataFrame
    top: DataFrame
    keys: tuple[str, ...] = ()
    """The columns that identify each selection when the panels contain several."""

    @classmethod
    def of(
        cls,
        demand: DataFrame,
        selection: Selection = Selection(),
        heat: HeatRule = HeatRule(),
    ) -> Dashboard:
        """Build the panels from demand rows that include their day's `lluvia` and `temp_max`.

        The input is scanned once and aggregated by day and mode, and by operator. All panels read
        that snapshot, so they stay consistent even if the input changes.
        """
        grouped = group_by_grouping_sets(
            selection.apply(demand), [], _DAY_AND_MODE, [OPERATOR]
        )
        return cls.of_sums(grouped.agg(*sums()), heat=heat)

    @classmethod
    def of_sums(
        cls, totals: DataFrame, keys: tuple[str, ...] = (), heat: HeatRule = HeatRule()
    ) -> Dashboard:
        """Build each key's panels from its totals by day and mode and its totals by operator."""
        totals, metrics = checkpoint_with_metrics(totals, n=F.count("*"))
        if metrics["n"] <= _SUMS_PER_TASK:
            totals = totals.coalesce(1)
        by_day = totals.filter(F.col(DAY).isNotNull())
        by_operator = totals.filter(F.col(DAY).isNull())
        conditions = by_day.groupBy(DAY).agg(
            F.max(RAIN).alias(RAIN), F.max(TEMP_MAX).alias(TEMP_MAX)
        )
        if keys:
            top_operators = market.get_top_operators_per_group(by_operator, keys)
        else:
            top_operators = market.top_operators(by_operator)
        return cls(
            kpi=kpis.headline(totals, conditions, keys, heat),
            trend=charts.demand_trend(by_day, keys).orderBy(*keys, DAY, MODE),
            rain=charts.compute_rain_by_mode(by_day, conditions, keys).orderBy(
                *keys, MODE, RAIN_LABEL
            ),
            week=charts.build_weekday_heatmap(by_day, keys),
            top=top_operators,
            keys=keys,
        )

    @property
    def cards(self) -> DataFrame:
        return build_kpi_cards(self.kpi)

    @property
    def panels(self) -> dict[str, DataFrame]:
        return {
            name: getattr(self, name)
            for name in ("kpi", "trend", "rain", "week", "top")
        }

    def as_one_table(self) -> DataFrame:
        """Union all panels in long format: the keys, `panel`, `series`, `point` and `amount`."""
        series, keys = F.col("series"), self.keys
        numeric_columns = [name for name in kpis.KPI_COLUMNS if name != "top_empresa"]
        kpi = self.kpi.unpivot(
            [*keys, "top_empresa"], numeric_columns, "series", "amount"
        )
        leader = F.when(
            series.isin("pasajeros_top", SHARE), F.col("top_empresa")
        ).otherwise("")
        panels = {
            "kpi": kpi.select(*keys, series, leader, "amount"),
            "trend": self.trend.select(*keys, MODE, DAY, charts.TREND),
            "rain": self.rain.select(*keys, MODE, RAIN_LABEL, QUANTITY),
            "week": self.week.unpivot(
                [*keys, MODE], list(WEEKDAY_COLUMNS), "point", "amount"
            ),
            "top": self.top.select(*keys, OPERATOR, RANKING, PASSENGERS),
        }
        return reduce(
            DataFrame.union,
            [_to_panel_rows(name, df, keys) for name, df in panels.items()],
        )


def build_view_panels(demand: DataFrame, views: DataFrame) -> DataFrame:
    """Build `Dashboard.as_one_table` per `view_id`, with the sidebar's lists as panel 'options'.

    All views are computed together in two scans, and identical selections are deduplicated.
    """
    keys = ("selection_id",)
    view_selections = checkpoint(normalize_view_selections(views))
    selections = Lookup.of(
        view_selections.groupBy("selection").agg(F.min("view_id").alias(*keys))
    )
    area_totals = checkpoint(aggregate_totals(demand, *_DAY_AND_MODE, *AREA_KEY))
    by_day = aggregate_totals(
        join_selections(area_totals, selections.for_join()), *keys, *_DAY_AND_MODE
    )
    by_operator = aggregate_totals(
        join_selections(demand, selections.for_join()), *keys, OPERATOR
    )
    dashboard = Dashboard.of_sums(
        by_day.unionByName(by_operator, allowMissingColumns=True), keys
    )
    kpi = (
        selections.rows.select(*keys)
        .join(dashboard.kpi, list(keys), "left")
        .fillna(kpis.EMPTY_KPI_DEFAULTS)
    )
    options = _to_panel_rows(
        "options", build_view_options(area_totals, selections.rows, keys), keys
    )
    panel_rows = replace(dashboard, kpi=kpi).as_one_table().union(options)
    view_mapping = view_selections.join(selections.rows, "selection").drop("selection")
    return view_mapping.join(panel_rows, list(keys)).drop(*keys)


def _to_panel_rows(panel_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rename and cast the key, series, point and amount columns, and add the panel name."""
    return df.toDF(*keys, "series", "point", "amount").select(
        *keys,
        F.lit(panel_name).alias("panel"),
        "series",
        F.col("point").cast("string"),
        F.col("amount").cast("double"),
    )
