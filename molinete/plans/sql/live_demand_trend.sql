-- uses: province_mode_days
SELECT provincia, tipo_transporte, dia_transporte, total AS cantidad, avg(total) OVER (
    PARTITION BY provincia, tipo_transporte ORDER BY dia_transporte ROWS 6 PRECEDING) AS tendencia
FROM province_mode_days
