-- uses: line_day_totals
SELECT nombre_empresa, linea, dia_transporte + 1 AS first_day,
    lead(dia_transporte) OVER (PARTITION BY nombre_empresa, linea ORDER BY dia_transporte) - 1
        AS last_day,
    (last_day - dia_transporte)::INT AS n_days
FROM line_day_totals QUALIFY n_days >= 3
