-- uses: dashboard_slice scoped_kpis
WITH days AS (
    SELECT tipo_transporte, dia_transporte, sum(cantidad) AS total
    FROM dashboard_slice WHERE tipo_transporte IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT tipo_transporte, unnest(range(1, 8)) AS weekday,
        unnest(['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo']) AS label
    FROM days
), numbers AS (
    SELECT * EXCLUDE (scope) REPLACE (pasajeros_top::DOUBLE AS pasajeros_top)
    FROM scoped_kpis WHERE scope.kind = 'slice'
)
SELECT 'kpi' AS panel, series, if(series IN ('pasajeros_top', 'cuota'), top_empresa, '') AS point,
    amount
FROM numbers UNPIVOT INCLUDE NULLS (amount FOR series IN (COLUMNS(* EXCLUDE (top_empresa))))
UNION ALL
SELECT 'trend', tipo_transporte, dia_transporte::VARCHAR,
    avg(total) OVER (PARTITION BY tipo_transporte ORDER BY dia_transporte ROWS 6 PRECEDING)
FROM days
UNION ALL
SELECT 'rain', tipo_transporte, if(precipitacion_total > 0, 'Lluvia', 'Seco'), avg(cantidad)
FROM dashboard_slice WHERE tipo_transporte IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'week', g.tipo_transporte, g.label, coalesce(avg(d.total), 0)
FROM grid g
LEFT JOIN days d ON d.tipo_transporte = g.tipo_transporte AND isodow(d.dia_transporte) = g.weekday
GROUP BY ALL
UNION ALL
SELECT 'top', nombre_empresa,
    (row_number() OVER (ORDER BY sum(cantidad) DESC, nombre_empresa))::VARCHAR AS place,
    sum(cantidad)
FROM dashboard_slice GROUP BY nombre_empresa QUALIFY place::INT <= 10
