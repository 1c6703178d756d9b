-- uses: parsed_trips weather_daily
WITH memberships AS (
    SELECT t.passengers, unnest([
        'read',
        if(t.day IS NULL, 'bad_day', 'clean'),
        if(t.day IS NOT NULL AND w.dia_transporte IS NULL, 'no_weather', NULL),
        if(t.day IS NULL, NULL, if(t.boat, 'boats', 'served'))
    ]) AS stage
    FROM parsed_trips t LEFT JOIN weather_daily w ON w.dia_transporte = t.day
)
SELECT stage, count(passengers) AS n_rows, coalesce(sum(passengers), 0)::BIGINT AS pasajeros
FROM (SELECT unnest(['read', 'bad_day', 'clean', 'no_weather', 'boats', 'served']) AS stage)
LEFT JOIN memberships USING (stage)
GROUP BY stage
UNION ALL SELECT 'weather_hours', count(*), NULL FROM weather_hours
UNION ALL SELECT 'weather_days', count(*), NULL FROM weather_daily
