"""Headline KPIs: the impact of rain, heat and weekends on ridership, and the top operator.

Column names match the dashboard. Each row below lists two means of daily passengers, followed by
the percent change of the first relative to the second::

    d_lluvia, d_seco, imp_lluvia        wet and dry days
    d_calor, d_fresco, imp_calor        days at or above `umbral` degrees, and cooler days
    p_fin, p_lab, imp_finde             weekends and working days

`top_empresa` is the leading operator, with its passengers in `pasajeros_top` and share in `cuota`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, OPERATOR, PASSENGERS, RAIN, SHARE, TEMP_MAX
from molinete.functions.days import is_weekend
from molinete.functions.measures import array_mean, percent_change, percent_of
from molinete.lookups import Lookup
from molinete.operators import selection
from molinete.operators.demand import group_by_grouping_sets, sums, aggregate_totals
from molinete.operators.ranking import max_by_weight

# Placeholder shown as the top operator when a selection has no records.
NO_LEADER = "Sin Datos"

EFFECT_COLUMNS = (
    "d_lluvia",
    "d_seco",
    "imp_lluvia",
    "umbral",
    "d_calor",
    "d_fresco",
    "imp_calor",
    "p_fin",
    "p_lab",
    "imp_finde",
)
KPI_COLUMNS = (*EFFECT_COLUMNS, "top_empresa", "pasajeros_top", SHARE)

EMPTY_KPI_DEFAULTS = {
    "imp_lluvia": 0.0,
    "imp_calor": 0.0,
    "imp_finde": 0.0,
    "top_empresa": NO_LEADER,
    "pasajeros_top": 0,
    SHARE: 0.0,
}


@dataclass(frozen=True)
class HeatRule:
    """Inclusive hot-day threshold: `degrees`, or the `quantile` of daily highs if none exceeds it."""

    degrees: float = 30.0
    quantile: float = 0.8

    def threshold(self) -> Column:
        """Return the threshold as an aggregate expression. Expects one row per day."""
        fixed_threshold = F.when(F.max(TEMP_MAX) > self.degrees, float(self.degrees))
        return fixed_threshold.otherwise(F.percentile(TEMP_MAX, self.quantile))


def compute_daily_totals(
    demand: DataFrame, conditions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum passengers per key and day, then left join the daily weather conditions."""
    return aggregate_totals(demand, *keys, DAY).join(conditions, DAY, "left")


def rain_aggregates() -> list[Column]:
    """Return rain aggregates over daily totals. Days without weather data are excluded."""
    is_wet = F.col(RAIN) > 0
    is_dry = F.col(RAIN) == 0
    passengers = F.col(PASSENGERS)
    wet_mean = F.avg(F.when(is_wet, passengers))
    dry_mean = F.avg(F.when(is_dry, passengers))
    return [
        F.count_if(is_wet).alias("wet_days"),
        F.count_if(is_dry).alias("dry_days"),
        wet_mean.alias("d_lluvia"),
        dry_mean.alias("d_seco"),
        percent_change(wet_mean, dry_mean).alias("imp_lluvia"),
    ]


def compute_effects(
    daily_totals: DataFrame, keys: Sequence[str] = (), heat: HeatRule = HeatRule()
) -> DataFrame:
    """Compute `EFFECT_COLUMNS` and `wet_days` per key from the output of `compute_daily_totals`."""
    summary = daily_totals.groupBy(*keys).agg(*_day_aggregates(heat))
    return _with_impacts(summary).select(*keys, *EFFECT_COLUMNS, "wet_days")


def headline(
    marginal_totals: DataFrame,
    conditions: DataFrame,
    keys: Sequence[str] = (),
    heat: HeatRule = HeatRule(),
) -> DataFrame:
    """Compute `KPI_COLUMNS` per key from the output of `demand.compute_marginal_totals`.

    Always returns one row when `keys` is empty.
    """
    totals = aggregate_totals(marginal_totals, *keys, DAY, OPERATOR).join(
        conditions, DAY, "left"
    )
    summary = totals.groupBy(*keys).agg(*_day_aggregates(heat), *_leader_aggregates())
    return _with_impacts(summary).select(*keys, *KPI_COLUMNS).fillna(EMPTY_KPI_DEFAULTS)


def _day_aggregates(heat: HeatRule) -> list[Column]:
    """Return aggregate expressions over one row per day. Rows with a null day are ignored.

    The heat threshold depends on all days. Each key's days (at most one per date) are therefore
    collected into an array alongside the threshold, which avoids a second pass and a join.
    """
    weekend = is_weekend(F.col(DAY))
    passengers = F.col(PASSENGERS)
    observation = F.when(F.col(TEMP_MAX).isNotNull(), F.struct(TEMP_MAX, PASSENGERS))
    return [
        *rain_aggregates(),
        heat.threshold().alias("umbral"),
        F.avg(F.when(weekend, passengers)).alias("p_fin"),
        F.avg(F.when(~weekend, passengers)).alias("p_lab"),
        F.collect_list(observation).alias("days"),
    ]


def _leader_aggregates() -> list[Column]:
    """Return top-operator aggregates over one row per operator, using only rows with a null day."""
    operator, total = (
        F.when(F.col(DAY).isNull(), F.col(column)) for column in (OPERATOR, PASSENGERS)
    )
    return [
        max_by_weight(operator, total).alias("top_empresa"),
        F.max(total).alias("pasajeros_top"),
        percent_of(F.max(total), F.sum(total)).alias(SHARE),
    ]


def _with_impacts(summary: DataFrame) -> DataFrame:
    threshold = F.col("umbral")
    hot_days = F.filter("days", lambda day: day[TEMP_MAX] >= threshold)
    mild_days = F.filter("days", lambda day: day[TEMP_MAX] < threshold)
    means = {
        "d_calor": array_mean(hot_days[PASSENGERS]),
        "d_fresco": array_mean(mild_days[PASSENGERS]),
    }
    impacts = {
        "imp_calor": percent_change(F.col("d_calor"), F.col("d_fresco")),
        "imp_finde": percent_change(F.col("p_fin"), F.col("p_lab")),
    }
    return summary.withColumns(means).withColumns(impacts)


def compute_area_kpis(marginal_totals: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute headline KPIs for each province and each jurisdiction of Buenos Aires.

    Expects the output of `demand.compute_marginal_totals` by province and jurisdiction.
    """
    return headline(
        selection.explode_by_area(marginal_totals), conditions, selection.AREA_KEY
    )


def compute_view_kpis(
    demand: DataFrame, conditions: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute headline KPIs for every saved view. Identical selections are computed only once.

    Operator totals stay at daily grain until they are matched to each selection's period.
    """
    view_selections = selection.normalize_view_selections(views)
    distinct_selections = Lookup.of(
        view_selections.groupBy("selection").agg(F.min("view_id").alias("selection_id"))
    )
    daily_totals = group_by_grouping_sets(
        demand, [DAY, *selection.AREA_KEY], [], [OPERATOR]
    ).agg(*sums())
    marginal_totals = selection.join_selections(
        daily_totals, distinct_selections.for_join()
    ).withColumn(DAY, F.when(F.col(OPERATOR).isNull(), F.col(DAY)))
    return (
        view_selections.join(distinct_selections.rows, "selection")
        .join(
            headline(marginal_totals, conditions, ["selection_id"]),
            "selection_id",
            "left",
        )
        .select("view_id", *KPI_COLUMNS)
        .fillna(EMPTY_KPI_DEFAULTS)
    )
