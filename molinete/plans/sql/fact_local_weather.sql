-- uses: serving_table place_sites site_weather_daily
SELECT dia_transporte, nombre_empresa, linea, tipo_transporte, jurisdiccion, provincia, municipio,
    cantidad, site_id,
    CASE WHEN l.response_id IS NOT NULL THEN 'local'
        WHEN t.precipitacion_total IS NOT NULL THEN 'central' ELSE 'none' END AS weather_source,
    if(weather_source = 'local', l.temp_promedio, t.temp_promedio) AS temp_promedio,
    if(weather_source = 'local', l.temp_max, t.temp_max) AS temp_max,
    if(weather_source = 'local', l.temp_min, t.temp_min) AS temp_min,
    if(weather_source = 'local', l.precipitacion_total, t.precipitacion_total) AS precipitacion_total
FROM serving_table t
LEFT JOIN place_sites USING (provincia, municipio)
LEFT JOIN site_weather_daily l USING (site_id, dia_transporte)
