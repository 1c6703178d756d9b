-- uses: served_trips
SELECT dia_transporte, nombre_empresa, linea, count(*) AS n_rows,
    count(DISTINCT cantidad) AS n_amounts, sum(cantidad)::BIGINT AS pasajeros,
    (sum(cantidad) - sum(DISTINCT cantidad))::BIGINT AS surplus
FROM served_trips GROUP BY ALL HAVING count(*) > 1
