-- uses: fact_incremental_append place_spellings fact_weather_backfill
WITH changes AS (
    SELECT *, unnest([1, 2, 3, 4]) AS change_no FROM fact_incremental_append
    WHERE NOT contains(lower(coalesce(tipo_transporte, '')), 'lancha')
), shown AS (
    SELECT DISTINCT tidy, as_province FROM place_spellings
)
SELECT change_no, c.dia_transporte, shown.as_province AS provincia, count(*) AS n_rows,
    sum(cantidad)::BIGINT AS pasajeros,
    if(change_no < 3, c.precipitacion_total, filled.precipitacion_total) AS precipitacion_total,
    if(change_no < 3, c.temp_max, filled.temp_max) AS temp_max
FROM changes c
JOIN shown ON shown.tidy = c.provincia
JOIN fact_weather_backfill filled USING (dia_transporte)
WHERE (change_no <> 1 OR batch_month < DATE '2025-12-01')
    AND (change_no <> 4 OR c.dia_transporte >= DATE '2025-04-15')
GROUP BY ALL
