-- uses: line_days_upsert
SELECT date_trunc('month', dia_transporte)::DATE AS month_start, nombre_empresa,
    coalesce(sum(t.pasajeros), 0)::BIGINT AS total_before, sum(u.pasajeros)::BIGINT AS total_after,
    count(*) FILTER (u.pasajeros <> t.pasajeros) AS n_changed,
    count(*) FILTER (outcome = 'inserted') AS n_inserted,
    if(total_before > 0, 100 * (total_after - total_before) / total_before, 0) AS change_pct
FROM line_days_upsert u LEFT JOIN line_day_totals t USING (dia_transporte, nombre_empresa, linea)
GROUP BY 1, 2
