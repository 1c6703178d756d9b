-- uses: line_day_totals
SELECT nombre_empresa, linea, dia_transporte, pasajeros AS cantidad,
    avg(pasajeros) OVER (line ROWS 6 PRECEDING) AS tendencia,
    avg(pasajeros) OVER (line RANGE INTERVAL 6 DAYS PRECEDING) AS calendar_mean
FROM line_day_totals WINDOW line AS (PARTITION BY nombre_empresa, linea ORDER BY dia_transporte)
