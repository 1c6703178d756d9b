-- uses: served_trips place_sites site_weather_daily
WITH days AS (
    SELECT provincia, municipio, site_id, dia_transporte, precipitacion_total AS rain,
        sum(cantidad) AS total
    FROM served_trips
    JOIN place_sites USING (provincia, municipio)
    JOIN site_weather_daily USING (site_id, dia_transporte)
    GROUP BY ALL
)
SELECT provincia, municipio, site_id,
    count(*) FILTER (rain > 0) AS wet_days, count(*) FILTER (rain = 0) AS dry_days,
    avg(total) FILTER (rain > 0) AS d_lluvia, avg(total) FILTER (rain = 0) AS d_seco,
    if(d_lluvia IS NOT NULL AND d_seco > 0, 100 * (d_lluvia - d_seco) / d_seco, 0) AS imp_lluvia
FROM days GROUP BY 1, 2, 3
