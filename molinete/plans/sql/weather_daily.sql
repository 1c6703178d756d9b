-- uses: weather_hours
-- Readings are summed as whole millionths, so that a tie in the second decimal is exact.
SELECT dia_transporte,
    round_even(sum(degrees) / (count(degrees) * 1e5), 0) / 10 AS temp_promedio,
    round_even(max(degrees) / 1e5, 0) / 10 AS temp_max,
    round_even(min(degrees) / 1e5, 0) / 10 AS temp_min,
    coalesce(sum(round(precipitation * 1e6)), 0) / 1e6 AS precipitacion_total
FROM (SELECT *, round(temperature_2m * 1e6) AS degrees FROM weather_hours)
GROUP BY ALL
