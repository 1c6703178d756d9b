-- uses: served_trips
WITH totals AS (
    SELECT provincia, nombre_empresa, sum(cantidad)::BIGINT AS pasajeros,
        sum(sum(cantidad)) OVER (PARTITION BY provincia) AS everyone
    FROM served_trips GROUP BY provincia, nombre_empresa
)
SELECT provincia,
    (row_number() OVER (PARTITION BY provincia ORDER BY pasajeros DESC, nombre_empresa))::INT
        AS ranking,
    nombre_empresa, pasajeros, if(everyone > 0, 100 * pasajeros / everyone, 0) AS cuota
FROM totals QUALIFY ranking <= 10
