-- uses: site_weather_daily
WITH placed AS (
    SELECT site_id, radians(latitude) AS north, radians(longitude) AS east FROM weather_sites
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), calendar AS (
    SELECT *, DATE '2025-01-01' + unnest(range(365))::INT AS dia_transporte FROM placed
), offers AS (
    SELECT c.site_id, c.dia_transporte, p.site_id AS source_site_id,
        2 * 6371 * asin(sqrt(least(1, sin((c.north - p.north) / 2) ** 2
            + cos(c.north) * cos(p.north) * sin((c.east - p.east) / 2) ** 2))) AS distance_km,
        temp_promedio, temp_max, temp_min, precipitacion_total
    FROM calendar c
    JOIN site_weather_daily w USING (dia_transporte)
    JOIN placed p ON p.site_id = w.site_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY c.site_id, c.dia_transporte
        ORDER BY p.site_id <> c.site_id, round(1000 * distance_km), p.site_id
    )
)
SELECT * EXCLUDE (north, east) FROM calendar LEFT JOIN offers USING (site_id, dia_transporte)
