-- uses: served_trips
WITH defaulted AS (
    SELECT 'provincia' AS column_name, * FROM served_trips
    WHERE lower(clean_province) IN ('desconocida', 'jn', 'sin datos de provincia')
    UNION ALL
    SELECT 'jurisdiccion', * FROM served_trips
    WHERE lower(clean_jurisdiction) IN ('desconocida', 'sin datos de jurisdicción')
)
SELECT column_name, nombre_empresa, tipo_transporte, count(*) AS n_rows,
    sum(cantidad)::BIGINT AS pasajeros,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM defaulted GROUP BY 1, 2, 3
