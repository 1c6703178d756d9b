WITH usable AS (
    SELECT doc_id, hourly FROM weather_docs
    WHERE len(hourly.time) = len(hourly.temperature_2m)
        AND len(hourly.time) = len(hourly.precipitation)
        AND len(list_filter(hourly.time, lambda stamp: stamp IS DISTINCT FROM
            strftime(try_strptime(stamp, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M'))) = 0
), listed AS (
    SELECT doc_id, generate_subscripts(hourly.time, 1) AS position, unnest(hourly.time) AS stamp,
        unnest(hourly.temperature_2m) AS degrees, unnest(hourly.precipitation) AS millimetres
    FROM usable
)
SELECT doc_id, (position - 1)::INT AS hour_no, strptime(stamp, '%Y-%m-%dT%H:%M') AS local_time,
    local_time::DATE AS dia_transporte,
    CASE WHEN isfinite(degrees) THEN degrees END AS temperature_2m,
    CASE WHEN isfinite(millimetres) THEN millimetres END AS precipitation
FROM listed WHERE stamp IS NOT NULL
