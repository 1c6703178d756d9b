-- uses: rain_labelled_trips
SELECT tipo_transporte, clima, count(*) AS n_rows, avg(cantidad) AS cantidad
FROM rain_labelled_trips GROUP BY ALL
