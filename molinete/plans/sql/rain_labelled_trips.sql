-- uses: served_trips weather_daily
SELECT tipo_transporte, if(precipitacion_total > 0, 'Lluvia', 'Seco') AS clima, cantidad
FROM served_trips LEFT JOIN weather_daily USING (dia_transporte)
WHERE tipo_transporte IS NOT NULL
