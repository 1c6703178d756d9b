-- uses: served_trips
WITH totals AS (
    SELECT nombre_empresa, sum(cantidad)::BIGINT AS pasajeros, sum(sum(cantidad)) OVER () AS everyone
    FROM served_trips GROUP BY nombre_empresa
)
SELECT nombre_empresa, pasajeros, row_number() OVER best_first AS ranking,
    if(everyone > 0, 100 * pasajeros / everyone, 0) AS cuota,
    if(everyone > 0, 100 * sum(pasajeros) OVER best_first / everyone, 0) AS running_cuota
FROM totals WINDOW best_first AS (ORDER BY pasajeros DESC, nombre_empresa)
