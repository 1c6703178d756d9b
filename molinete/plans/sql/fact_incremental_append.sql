-- uses: parsed_trips place_spellings jurisdiction_names weather_daily
SELECT t.day AS dia_transporte, t.nombre_empresa, t.linea, t.tipo_transporte,
    j.clean_name AS jurisdiccion, p.tidy AS provincia, m.tidy AS municipio, t.passengers AS cantidad,
    w.* EXCLUDE (dia_transporte), date_trunc('month', t.received_at)::DATE AS batch_month
FROM parsed_trips t
JOIN jurisdiction_names j ON j.raw_name IS NOT DISTINCT FROM t.jurisdiccion
JOIN place_spellings p ON p.raw_name = coalesce(t.provincia, 'Desconocida')
JOIN place_spellings m ON m.raw_name = coalesce(t.municipio, 'Desconocido')
LEFT JOIN weather_daily w ON w.dia_transporte = t.day
WHERE t.day IS NOT NULL AND EXISTS (FROM weather_daily)
