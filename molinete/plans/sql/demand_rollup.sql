-- uses: served_trips
SELECT month_start, provincia, tipo_transporte, grouping(tipo_transporte) = 1 AS all_modes,
    sum(cantidad)::BIGINT AS pasajeros, count(*) AS n_rows, count(DISTINCT dia_transporte) AS n_days
FROM served_trips GROUP BY CUBE (month_start, provincia, tipo_transporte) HAVING count(*) > 0
