-- uses: daily_mart
SELECT dia_transporte, provincia, tipo_transporte, sum(pasajeros)::BIGINT AS pasajeros,
    sum(n_rows)::BIGINT AS n_rows, lluvia
FROM daily_mart GROUP BY ALL
