-- uses: named_trips
WITH known AS (
    FROM named_trips WHERE tipo_transporte IS NOT NULL AND nombre_empresa <> 'None'
), by_line AS (
    SELECT DISTINCT ON (nombre_empresa, linea) nombre_empresa, linea, tipo_transporte AS line_mode
    FROM known GROUP BY 1, 2, 3 ORDER BY count(*) DESC, line_mode
), by_operator AS (
    SELECT DISTINCT ON (nombre_empresa) nombre_empresa, tipo_transporte AS operator_mode
    FROM known GROUP BY 1, 2 ORDER BY count(*) DESC, operator_mode
), lacking AS (
    SELECT nombre_empresa, linea, count(*) AS n_rows, sum(cantidad)::BIGINT AS pasajeros
    FROM named_trips WHERE tipo_transporte IS NULL GROUP BY ALL
)
SELECT lacking.*, coalesce(line_mode, operator_mode) AS tipo_transporte,
    CASE WHEN line_mode IS NOT NULL THEN 'line' WHEN operator_mode IS NOT NULL THEN 'operator'
        ELSE 'none' END AS basis
FROM lacking
LEFT JOIN by_line USING (nombre_empresa, linea)
LEFT JOIN by_operator USING (nombre_empresa)
