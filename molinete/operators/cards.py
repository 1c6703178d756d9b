"""Format the headline KPIs as the four cards at the top of the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import SHARE
from molinete.functions.display import (
    grouped_number,
    format_plain_number,
    signed_number,
)

# Card templates in display order, each as (title, headline, detail).
RAIN_CARD = ("Impacto lluvias", "{} pas/día", "{}% vs secos")
HEAT_CARD = ("Impacto calor (≥{}°C)", "{} pas/día", "{}% vs templados")
WEEKEND_CARD = ("Fin de semana", "{} pas/día", "{}% vs laborales")
LEADER_CARD = ("Empresa líder", "{}", "{}% cuota de mercado")

_CARD_FIELDS = ("title", "headline", "detail")


def build_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Format a `kpis.headline` row as cards: `card_no`, `title`, `headline`, `detail`, `tone`."""
    heat_threshold = F.coalesce(format_plain_number(F.col("umbral"), 0), F.lit("nan"))
    leader_values = {
        "headline": F.col("top_empresa"),
        "detail": format_plain_number(F.col(SHARE), 1),
    }
    cards = F.array(
        _build_impact_card(RAIN_CARD, "d_lluvia", "imp_lluvia"),
        _build_impact_card(HEAT_CARD, "d_calor", "imp_calor", title=heat_threshold),
        _build_impact_card(WEEKEND_CARD, "p_fin", "imp_finde"),
        _build_card(LEADER_CARD, F.lit("neutral"), **leader_values),
    )
    exploded = kpis.select(F.posexplode(cards).alias("position", "card"))
    return exploded.select((F.col("position") + 1).alias("card_no"), "card.*")


def _build_impact_card(
    templates: tuple[str, ...], mean_col: str, impact_col: str, **values: Column
) -> Column:
    return _build_card(
        templates,
        F.when(F.col(impact_col) < 0, "neg").otherwise("pos"),
        headline=grouped_number(F.coalesce(mean_col, F.lit(0.0))),
        detail=signed_number(F.col(impact_col), 1),
        **values,
    )


def _build_card(templates: tuple[str, ...], tone: Column, **values: Column) -> Column:
    fields = [
        F.replace(F.lit(template), F.lit("{}"), values.get(field)).alias(field)
        for field, template in zip(_CARD_FIELDS, templates)
    ]
    return F.struct(*fields, tone.alias("tone"))
