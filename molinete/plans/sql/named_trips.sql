-- uses: parsed_trips place_spellings jurisdiction_names operator_spellings
-- Dated records in the dashboard's spellings, boats included.
SELECT t.day AS dia_transporte, o.shown AS nombre_empresa,
    regexp_replace(coalesce(t.linea, 'None'), 'BSAS_LINEA_', '', 'gi') AS linea,
    upper(left(t.tipo_transporte, 1)) || lower(substr(t.tipo_transporte, 2)) AS tipo_transporte,
    j.jurisdiccion, p.as_province AS provincia, m.tidy AS municipio, t.passengers AS cantidad,
    t.boat, t.received_at, coalesce(isfinite(t.cantidad), false) AS counted,
    p.tidy AS clean_province, j.clean_name AS clean_jurisdiction
FROM parsed_trips t
JOIN operator_spellings o ON o.raw_name IS NOT DISTINCT FROM t.nombre_empresa
JOIN jurisdiction_names j ON j.raw_name IS NOT DISTINCT FROM t.jurisdiccion
JOIN place_spellings p ON p.raw_name = coalesce(t.provincia, 'Desconocida')
JOIN place_spellings m ON m.raw_name = coalesce(t.municipio, 'Desconocido')
WHERE t.day IS NOT NULL
