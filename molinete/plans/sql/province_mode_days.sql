-- uses: daily_mart
SELECT provincia, tipo_transporte, dia_transporte, lluvia, temp_max, sum(pasajeros)::BIGINT AS total
FROM daily_mart WHERE tipo_transporte IS NOT NULL GROUP BY ALL
