-- uses: daily_mart
-- The demand, once for every scope for which headline numbers are reported.
SELECT 'country' AS kind, NULL::VARCHAR AS name, NULL::VARCHAR AS part, * FROM daily_mart
UNION ALL
SELECT 'month', date_trunc('month', dia_transporte)::DATE::VARCHAR, NULL, * FROM daily_mart
UNION ALL
SELECT 'area', provincia, NULL, * FROM daily_mart
UNION ALL
SELECT 'area', provincia, jurisdiccion, * FROM daily_mart WHERE provincia = 'Buenos Aires'
UNION ALL
SELECT 'slice', NULL, NULL, * FROM daily_mart
WHERE dia_transporte BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
    AND provincia = 'Buenos Aires' AND jurisdiccion = 'CABA' AND EXISTS (FROM weather_daily)
UNION ALL
SELECT 'view', v.view_id::VARCHAR, NULL, m.* FROM daily_mart m JOIN saved_views v
    ON (v.start_date IS NULL OR v.end_date IS NULL
        OR m.dia_transporte BETWEEN v.start_date AND v.end_date)
    AND coalesce(v.provincia, 'Todas') IN ('Todas', m.provincia)
    AND (v.provincia IS DISTINCT FROM 'Buenos Aires'
        OR coalesce(v.jurisdiccion, 'Todas') IN ('Todas', m.jurisdiccion))
UNION ALL BY NAME
SELECT 'place' AS kind, provincia AS name, municipio AS part, dia_transporte, nombre_empresa,
    cantidad AS pasajeros, precipitacion_total AS lluvia, temp_max
FROM served_trips LEFT JOIN weather_daily USING (dia_transporte)
