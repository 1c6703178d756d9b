"""Dashboard sidebar filters: date range, province and, for Buenos Aires, jurisdiction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, JURISDICTION, PROVINCE
from molinete.functions.names import BUENOS_AIRES
from molinete.operators.ranking import RANKING, rank_all
from molinete.period import Period
from molinete.scratch import checkpoint

ALL = "Todas"
AREA_KEY = (PROVINCE, JURISDICTION)


@dataclass(frozen=True)
class Selection:
    """A user's filter values. None, 'Todas' or a missing date bound disables that filter."""

    first_day: date | None = None
    last_day: date | None = None
    province: str | None = ALL
    jurisdiction: str | None = ALL

    @property
    def period(self) -> Period | None:
        return (
            Period(self.first_day, self.last_day)
            if self.first_day and self.last_day
            else None
        )

    @property
    def offers_jurisdictions(self) -> bool:
        return self.province == BUENOS_AIRES

    def in_period(self) -> Column:
        return self.period.contains(F.col(DAY)) if self.period else F.lit(True)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Filter rows by this selection, using exact matches on normalized names."""
        rows = rows.filter(self.in_period())
        if self.province not in (None, ALL):
            rows = rows.filter(F.col(PROVINCE) == self.province)
        if self.offers_jurisdictions and self.jurisdiction not in (None, ALL):
            rows = rows.filter(F.col(JURISDICTION) == self.jurisdiction)
        return rows


def options(rows: DataFrame, selection: Selection) -> DataFrame:
    """Return the options for each cascading filter, restricted by the preceding filters.

    'periodo' lists the minimum and maximum date. 'provincia' and 'jurisdiccion' list 'Todas'
    followed by the sorted names. Empty input produces no options.
    """

    def build_option(selector: str, choice: Column, **extra_fields: Column) -> Column:
        extra_cols = [column.alias(name) for name, column in extra_fields.items()]
        return F.struct(
            F.lit(selector).alias("selector"), choice.alias("choice"), *extra_cols
        )

    area_days = checkpoint(rows.select(DAY, *AREA_KEY).distinct())
    selector_cols = {PROVINCE: F.col(PROVINCE)}
    if selection.offers_jurisdictions:
        selector_cols[JURISDICTION] = F.when(
            F.col(PROVINCE) == selection.province, F.col(JURISDICTION)
        )
    area_options = (
        area_days.filter(selection.in_period())
        .select(
            F.inline(
                F.array(
                    *[
                        build_option(selector, column)
                        for selector, column in selector_cols.items()
                    ]
                )
            )
        )
        .dropna()
        .distinct()
    )
    fixed_options = [
        build_option("periodo", F.col("first").cast("string"), option_no=F.lit(0)),
        build_option("periodo", F.col("last").cast("string"), option_no=F.lit(1)),
        *[
            build_option(selector, F.lit(ALL), option_no=F.lit(0))
            for selector in selector_cols
        ],
    ]
    date_bounds = area_days.agg(
        F.min(DAY).alias("first"), F.max(DAY).alias("last")
    ).dropna()
    return (
        rank_all(area_options, [F.col("choice")], ["selector"])
        .select("selector", F.col(RANKING).cast("int").alias("option_no"), "choice")
        .unionByName(date_bounds.select(F.inline(F.array(*fixed_options))))
    )


def explode_by_area(demand: DataFrame, national: bool = False) -> DataFrame:
    """Explode each row into one row per selectable area containing it, with null meaning 'all'.

    The areas are its province, its jurisdiction (Buenos Aires only) and optionally the country.
    """

    def build_area(province: Column, jurisdiction: Column) -> Column:
        return F.struct(province.alias(PROVINCE), jurisdiction.alias(JURISDICTION))

    province = F.col(PROVINCE)
    wildcard = F.lit(None).cast("string")
    rollup_areas = [
        build_area(province, wildcard),
        *([build_area(wildcard, wildcard)] if national else []),
    ]
    areas = F.when(
        province == BUENOS_AIRES,
        F.array(*rollup_areas, build_area(province, F.col(JURISDICTION))),
    )
    other_cols = [name for name in demand.columns if name not in AREA_KEY]
    return demand.select(*other_cols, F.inline(areas.otherwise(F.array(*rollup_areas))))


def normalize_view_selections(views: DataFrame) -> DataFrame:
    """Return each `view_id` with a canonical `selection`, so equivalent filters compare equal."""
    has_date_range = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    jurisdiction = F.when(
        F.col(PROVINCE) == BUENOS_AIRES, F.nullif(JURISDICTION, F.lit(ALL))
    )
    selection = F.struct(
        F.when(has_date_range, F.col("start_date")).alias("first_day"),
        F.when(has_date_range, F.col("end_date")).alias("last_day"),
        F.nullif(PROVINCE, F.lit(ALL)).alias(PROVINCE),
        jurisdiction.alias(JURISDICTION),
    )
    return views.select("view_id", selection.alias("selection"))


def join_selections(demand: DataFrame, selections: DataFrame) -> DataFrame:
    """Join demand rows to the matching selections from `normalize_view_selections`.

    `explode_by_area` resolves the wildcards first. This allows an equi-join, so each row is only
    compared with the selections for its own areas.
    """
    selection = F.col("selection")
    in_period = F.col(DAY).between(selection["first_day"], selection["last_day"])
    same_area = [F.col(name).eqNullSafe(selection[name]) for name in AREA_KEY]
    return explode_by_area(demand, national=True).join(
        selections, [*same_area, selection["first_day"].isNull() | in_period]
    )


def build_view_options(
    demand: DataFrame, selections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the options per normalized selection: `keys`, `selector`, `choice` and a 1-based rank.

    The options are the provinces with data in the selected period and, when Buenos Aires is
    selected, its jurisdictions.
    """
    selection = F.col("selection")
    wildcard = F.lit(None).cast("string")
    province_selection = selection.withField(JURISDICTION, wildcard)
    provincial = selections.filter(selection[PROVINCE] == BUENOS_AIRES).withColumn(
        "selection", province_selection
    )
    nationwide = selections.withColumn(
        "selection", province_selection.withField(PROVINCE, wildcard)
    )
    area_days = demand.select(
        DAY, *AREA_KEY, F.struct(*AREA_KEY).alias("place")
    ).distinct()
    is_national = selection[PROVINCE].isNull()
    place = F.col("place")
    choices = join_selections(area_days, nationwide.union(provincial)).select(
        *keys,
        F.when(is_national, PROVINCE).otherwise(JURISDICTION).alias("selector"),
        F.when(is_national, place[PROVINCE])
        .otherwise(place[JURISDICTION])
        .alias("choice"),
    )
    ranked = rank_all(choices.distinct(), [F.col("choice")], [*keys, "selector"])
    return ranked.select(*keys, "selector", "choice", RANKING)
