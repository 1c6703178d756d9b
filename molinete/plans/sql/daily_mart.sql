-- uses: served_trips weather_daily
SELECT dia_transporte, provincia, jurisdiccion, tipo_transporte, nombre_empresa,
    sum(cantidad)::BIGINT AS pasajeros, count(*) AS n_rows, precipitacion_total AS lluvia, temp_max
FROM served_trips LEFT JOIN weather_daily USING (dia_transporte)
GROUP BY ALL
