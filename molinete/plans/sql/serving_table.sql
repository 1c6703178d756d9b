-- uses: served_trips weather_daily
SELECT dia_transporte, nombre_empresa, linea, tipo_transporte, jurisdiccion, provincia, municipio,
    cantidad, temp_promedio, temp_max, temp_min, precipitacion_total,
    dayname(dia_transporte) AS dia_semana,
    ['1-Lunes', '2-Martes', '3-Miércoles', '4-Jueves', '5-Viernes', '6-Sábado', '7-Domingo']
        [isodow(dia_transporte)] AS dia_semana_es,
    isodow(dia_transporte) >= 6 AS es_finde
FROM served_trips LEFT JOIN weather_daily USING (dia_transporte)
WHERE EXISTS (FROM weather_daily)
