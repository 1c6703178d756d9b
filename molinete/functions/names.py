"""Name normalization for places, transport modes, operators and lines.

Names are normalized in two stages. Cleaning (`clean_*`) standardizes them for the fact table while
staying close to the source value. Serving (`serve_*`) maps cleaned names to dashboard labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from molinete.functions.text import rewrite, sentence_case, strip, title_case

# Labels for missing values.
UNKNOWN_PROVINCE = "Desconocida"
UNKNOWN_JURISDICTION = "Desconocida"
UNKNOWN_MUNICIPALITY = "Desconocido"
UNNAMED = "None"

BUENOS_AIRES = "Buenos Aires"
CAPITAL = "CABA"

# Mojibake: the UTF-8 bytes of the replacement character U+FFFD decoded as latin1.
GARBLED_LETTER = "ï¿½"
LINE_PREFIX = "BSAS_LINEA_"
BOAT = "lancha"

# Province normalization rules, applied in order. The capital maps to Buenos Aires, as do records
# with national jurisdiction ("JN") or no province, which come from the metropolitan operators.
PROVINCE_RULES = (
    (r".*Aut.*Buenos.*", "Buenos Aires"),
    (r"C\.a\.b\.a.*", "Buenos Aires"),
    (r"^CABA$", "Buenos Aires"),
    (r".*Entre R.*", "Entre Ríos"),
    (r".*R.*o N.*", "Río Negro"),
    (r".*Neuqu.*", "Neuquén"),
    (r"Tucuman", "Tucumán"),
    (r"Cordoba", "Córdoba"),
    (r"Jn", "Buenos Aires"),
    (r"Desconocida", "Buenos Aires"),
    (r"Sin Datos de Provincia", "Buenos Aires"),
)

# Normalization rules, applied in order. Records with no jurisdiction come from the capital's metro.
JURISDICTION_RULES = (
    (r"C\.a\.b\.a.*", "CABA"),
    (r"Desconocida", "CABA"),
    (r"Sin Datos de Jurisdicción", "CABA"),
)


def clean_province(raw: Column) -> Column:
    return title_case(strip(F.coalesce(raw, F.lit(UNKNOWN_PROVINCE))))


def clean_municipality(raw: Column) -> Column:
    return title_case(strip(F.coalesce(raw, F.lit(UNKNOWN_MUNICIPALITY))))


def clean_jurisdiction(raw: Column) -> Column:
    return sentence_case(strip(F.coalesce(raw, F.lit(UNKNOWN_JURISDICTION))))


def serve_province(cleaned: Column) -> Column:
    return rewrite(cleaned, PROVINCE_RULES)


def serve_jurisdiction(cleaned: Column) -> Column:
    """Normalize a jurisdiction to title case, keeping the capital's acronym uppercase."""
    normalized = rewrite(F.coalesce(cleaned, F.lit(CAPITAL)), JURISDICTION_RULES)
    return F.regexp_replace(title_case(normalized), rf"(?i)^{CAPITAL}\z", CAPITAL)


def serve_mode(mode: Column) -> Column:
    """Convert a transport mode to sentence case, preserving nulls."""
    return sentence_case(mode)


def serve_line(line: Column, unnamed: str = UNNAMED) -> Column:
    return rewrite(F.coalesce(line, F.lit(unnamed)), [(LINE_PREFIX, "")])


def serve_operator(name: Column, unnamed: str = UNNAMED) -> Column:
    """Title-case an operator name and repair mojibake.

    Each garbled run becomes a single 'ñ', the most common accented letter in company names.
    """
    repaired = F.replace(
        F.coalesce(name, F.lit(unnamed)), F.lit(GARBLED_LETTER), F.lit("ñ")
    )
    return title_case(F.regexp_replace(repaired, "ñ+", "ñ"))


def is_boat(mode: Column) -> Column:
    """Check whether the transport mode is a boat. A null mode returns false."""
    return F.coalesce(mode.rlike(f"(?i){BOAT}"), F.lit(False))
