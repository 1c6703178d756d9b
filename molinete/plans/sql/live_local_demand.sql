-- uses: served_trips place_sites site_weather_daily
SELECT site_id, dia_transporte, sum(cantidad)::BIGINT AS pasajeros, precipitacion_total, temp_max
FROM served_trips
JOIN place_sites USING (provincia, municipio)
LEFT JOIN site_weather_daily USING (site_id, dia_transporte)
GROUP BY ALL
