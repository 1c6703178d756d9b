-- uses: served_trips
SELECT dia_transporte, tipo_transporte, sum(cantidad)::BIGINT AS cantidad
FROM served_trips WHERE tipo_transporte IS NOT NULL GROUP BY ALL
