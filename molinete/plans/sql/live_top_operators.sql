-- uses: served_trips
SELECT date_trunc('week', dia_transporte)::DATE AS week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY sum(cantidad) DESC, nombre_empresa))::INT
        AS ranking,
    nombre_empresa, sum(cantidad)::BIGINT AS pasajeros
FROM served_trips GROUP BY week_start, nombre_empresa QUALIFY ranking <= 10
