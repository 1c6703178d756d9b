-- uses: served_trips
SELECT nombre_empresa, linea, dia_transporte, sum(cantidad)::BIGINT AS pasajeros
FROM served_trips GROUP BY ALL
