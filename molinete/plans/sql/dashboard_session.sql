-- uses: serving_table saved_view_kpis
WITH dated AS (
    SELECT v.view_id, v.provincia AS chosen_province, v.jurisdiccion AS chosen_jurisdiction, s.*
    FROM saved_views v JOIN serving_table s
        ON v.start_date IS NULL OR v.end_date IS NULL
        OR s.dia_transporte BETWEEN v.start_date AND v.end_date
), chosen AS (
    SELECT * FROM dated
    WHERE coalesce(chosen_province, 'Todas') IN ('Todas', provincia)
        AND (chosen_province IS DISTINCT FROM 'Buenos Aires'
            OR coalesce(chosen_jurisdiction, 'Todas') IN ('Todas', jurisdiccion))
), days AS (
    SELECT view_id, tipo_transporte, dia_transporte, sum(cantidad) AS total
    FROM chosen WHERE tipo_transporte IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT view_id, tipo_transporte, unnest(range(1, 8)) AS weekday,
        unnest(['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo']) AS label
    FROM days
), numbers AS (
    SELECT * REPLACE (pasajeros_top::DOUBLE AS pasajeros_top) FROM saved_view_kpis
), choices AS (
    SELECT view_id, 'provincia' AS selector, provincia AS choice FROM dated
    UNION
    SELECT view_id, 'jurisdiccion', jurisdiccion FROM dated
    WHERE chosen_province = 'Buenos Aires' AND provincia = chosen_province
)
SELECT view_id, 'kpi' AS panel, series,
    if(series IN ('pasajeros_top', 'cuota'), top_empresa, '') AS point, amount
FROM numbers
UNPIVOT INCLUDE NULLS (amount FOR series IN (COLUMNS(* EXCLUDE (view_id, top_empresa))))
UNION ALL
SELECT view_id, 'trend', tipo_transporte, dia_transporte::VARCHAR,
    avg(total) OVER (PARTITION BY view_id, tipo_transporte ORDER BY dia_transporte ROWS 6 PRECEDING)
FROM days
UNION ALL
SELECT view_id, 'rain', tipo_transporte, if(precipitacion_total > 0, 'Lluvia', 'Seco'), avg(cantidad)
FROM chosen WHERE tipo_transporte IS NOT NULL GROUP BY ALL
UNION ALL
SELECT g.view_id, 'week', g.tipo_transporte, g.label, coalesce(avg(d.total), 0)
FROM grid g
LEFT JOIN days d ON d.view_id = g.view_id AND d.tipo_transporte = g.tipo_transporte
    AND isodow(d.dia_transporte) = g.weekday
GROUP BY ALL
UNION ALL
SELECT view_id, 'options', selector, choice,
    row_number() OVER (PARTITION BY view_id, selector ORDER BY choice)
FROM choices
UNION ALL
SELECT view_id, 'top', nombre_empresa,
    (row_number() OVER (PARTITION BY view_id ORDER BY sum(cantidad) DESC, nombre_empresa))::VARCHAR
        AS place,
    sum(cantidad)
FROM chosen GROUP BY view_id, nombre_empresa QUALIFY place::INT <= 10
