-- uses: mode_day_totals daily_totals
SELECT tipo_transporte, dia_semana_es, count(*) AS n_days, avg(cantidad) AS cantidad,
    substr(dia_semana_es, 3) AS caption
FROM mode_day_totals JOIN daily_totals USING (dia_transporte) GROUP BY ALL
