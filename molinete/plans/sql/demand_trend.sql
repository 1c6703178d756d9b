-- uses: mode_day_totals
SELECT *, avg(cantidad) OVER (
    PARTITION BY tipo_transporte ORDER BY dia_transporte ROWS 6 PRECEDING) AS tendencia
FROM mode_day_totals
