-- uses: served_trips weather_daily
SELECT dia_transporte, sum(cantidad)::BIGINT AS pasajeros, precipitacion_total AS lluvia, temp_max,
    ['1-Lunes', '2-Martes', '3-Miércoles', '4-Jueves', '5-Viernes', '6-Sábado', '7-Domingo']
        [isodow(dia_transporte)] AS dia_semana_es,
    isodow(dia_transporte) >= 6 AS es_finde
FROM served_trips LEFT JOIN weather_daily USING (dia_transporte)
GROUP BY ALL
