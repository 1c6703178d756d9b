"""Required columns of the warehouse tables. A load may pass through additional columns."""

TRIP = (
    "dia_transporte date, nombre_empresa string, linea string, tipo_transporte string, "
    "jurisdiccion string, provincia string, municipio string, cantidad bigint"
)
WEATHER = (
    "temp_promedio double, temp_max double, temp_min double, precipitacion_total double"
)

FACT = f"{TRIP}, {WEATHER}"
SERVING = f"{FACT}, dia_semana string, dia_semana_es string, es_finde boolean"
LOCAL_WEATHER_FACT = f"{TRIP}, site_id bigint, weather_source string, {WEATHER}"
SITE_WEATHER = f"site_id bigint, dia_transporte date, response_id bigint, {WEATHER}"
COMPLETED_WEATHER = f"site_id bigint, dia_transporte date, source_site_id bigint, distance_km double, {WEATHER}"
MART = (
    "dia_transporte date, provincia string, jurisdiccion string, tipo_transporte string, "
    "nombre_empresa string, pasajeros bigint, n_rows bigint, lluvia double, temp_max double"
)
