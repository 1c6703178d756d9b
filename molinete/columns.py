"""Column names shared across tables.

The stored names are in Spanish, matching the operators' source files and the dashboard.
"""

DAY = "dia_transporte"
OPERATOR = "nombre_empresa"
LINE = "linea"
MODE = "tipo_transporte"
JURISDICTION = "jurisdiccion"
PROVINCE = "provincia"
MUNICIPALITY = "municipio"
QUANTITY = "cantidad"
PROVISIONAL = "dato_preliminar"
RECEIVED_AT = "received_at"
SOURCE_FILE = "source_file"

TEMP_MEAN = "temp_promedio"
TEMP_MAX = "temp_max"
TEMP_MIN = "temp_min"
PRECIPITATION = "precipitacion_total"
SITE = "site_id"

PASSENGERS = "pasajeros"
N_ROWS = "n_rows"
SHARE = "cuota"
RAIN = "lluvia"
RAIN_LABEL = "clima"
WEEKEND = "es_finde"
MONTH = "month_start"

TRIP_DIMENSIONS = (DAY, OPERATOR, LINE, MODE, JURISDICTION, PROVINCE, MUNICIPALITY)
TRIP_COLUMNS = (*TRIP_DIMENSIONS, QUANTITY)
RAW_TRIP_COLUMNS = (*TRIP_COLUMNS, PROVISIONAL)
WEATHER_COLUMNS = (TEMP_MEAN, TEMP_MAX, TEMP_MIN, PRECIPITATION)
FACT_COLUMNS = (*TRIP_COLUMNS, *WEATHER_COLUMNS)
SERVING_COLUMNS = (*FACT_COLUMNS, "dia_semana", "dia_semana_es", WEEKEND)

# Line names are unique only within an operator, and municipality names only within a province.
LINE_KEY = (OPERATOR, LINE)
LINE_DAY_KEY = (DAY, OPERATOR, LINE)
PLACE_KEY = (PROVINCE, MUNICIPALITY)
