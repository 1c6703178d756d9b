-- uses: mode_day_totals
SELECT tipo_transporte,
    coalesce(avg(cantidad) FILTER (isodow(dia_transporte) = 1), 0) AS lunes,
    coalesce(avg(cantidad) FILTER (isodow(dia_transporte) = 2), 0) AS martes,
    coalesce(avg(cantidad) FILTER (isodow(dia_transporte) = 3), 0) AS miercoles,
    coalesce(avg(cantidad) FILTER (isodow(dia_transporte) = 4), 0) AS jueves,
    coalesce(avg(cantidad) FILTER (isodow(dia_transporte) = 5), 0) AS viernes,
    coalesce(avg(cantidad) FILTER (isodow(dia_transporte) = 6), 0) AS sabado,
    coalesce(avg(cantidad) FILTER (isodow(dia_transporte) = 7), 0) AS domingo
FROM mode_day_totals GROUP BY ALL
