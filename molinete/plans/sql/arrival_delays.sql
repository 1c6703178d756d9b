-- uses: served_trips
SELECT nombre_empresa, count(*) AS n_rows, count(*) FILTER (delay > 1) AS n_late,
    coalesce(sum(cantidad) FILTER (delay > 1), 0)::BIGINT AS late_passengers,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM (SELECT *, (received_at::DATE - dia_transporte)::INT AS delay FROM served_trips)
GROUP BY nombre_empresa
