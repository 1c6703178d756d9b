-- uses: response_hours
SELECT site_id, dia_transporte, response_id,
    round_even(sum(degrees) / (count(degrees) * 1e5), 0) / 10 AS temp_promedio,
    round_even(max(degrees) / 1e5, 0) / 10 AS temp_max,
    round_even(min(degrees) / 1e5, 0) / 10 AS temp_min,
    coalesce(sum(millimetres), 0) / 1e6 AS precipitacion_total
FROM response_hours
GROUP BY site_id, dia_transporte, response_id, fetched_at
QUALIFY row_number() OVER (
    PARTITION BY site_id, dia_transporte ORDER BY fetched_at DESC, response_id DESC) = 1
