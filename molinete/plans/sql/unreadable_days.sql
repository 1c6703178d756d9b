-- uses: parsed_trips
SELECT dia_transporte.regexp_replace('\p{L}+', 'a', 'g').regexp_replace('\d', '9', 'g') AS shape,
    count(*) AS n_rows, sum(passengers)::BIGINT AS pasajeros, min(dia_transporte) AS example
FROM parsed_trips WHERE day IS NULL GROUP BY ALL
