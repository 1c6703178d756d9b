-- uses: line_day_totals
SELECT *, median(pasajeros::DOUBLE) OVER alike AS typical, mad(pasajeros::DOUBLE) OVER alike AS spread,
    if(pasajeros > typical, 'high', 'low') AS direction
FROM line_day_totals
WINDOW alike AS (PARTITION BY nombre_empresa, linea, isodow(dia_transporte))
QUALIFY count(*) OVER alike >= 8 AND spread > 0 AND abs(pasajeros - typical) > 5 * spread
