-- uses: served_trips
SELECT nombre_empresa, sum(greatest(cantidad, 0))::BIGINT AS pasajeros,
    (sum(pasajeros) OVER ())::BIGINT AS grand_total
FROM served_trips GROUP BY nombre_empresa QUALIFY grand_total > 0 AND 100 * pasajeros >= grand_total
