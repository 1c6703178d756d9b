-- uses: mode_day_totals weather_daily
WITH hot AS (
    SELECT *, dia_transporte - (row_number() OVER (ORDER BY dia_transporte))::INT AS run
    FROM weather_daily WHERE temp_max >= 30
), spells AS (
    SELECT min(dia_transporte) AS first_day, max(dia_transporte) AS last_day, max(temp_max) AS peak
    FROM hot GROUP BY run
)
SELECT first_day, tipo_transporte, last_day, peak,
    (sum(cantidad) FILTER (dia_transporte >= first_day))::BIGINT AS pasajeros,
    coalesce(sum(cantidad) FILTER (dia_transporte <= last_day - 7), 0)::BIGINT AS week_before
FROM spells JOIN mode_day_totals ON dia_transporte BETWEEN first_day - 7 AND last_day
GROUP BY 1, 2, 3, 4 HAVING pasajeros IS NOT NULL
