-- uses: fact_table_load central_site_weather
WITH days AS (
    SELECT dia_transporte, count(*) AS n_rows, sum(cantidad)::BIGINT AS pasajeros
    FROM fact_table_load GROUP BY ALL
), weather AS (
    SELECT *, false AS filled FROM weather_daily
    UNION ALL
    SELECT *, true FROM central_site_weather ANTI JOIN weather_daily USING (dia_transporte)
)
SELECT * REPLACE (coalesce(filled, false) AS filled)
FROM days LEFT JOIN weather USING (dia_transporte)
