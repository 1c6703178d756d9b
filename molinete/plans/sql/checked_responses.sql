-- Every response with its status and its three lists of JSON values.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM weather_responses
), lists AS (
    SELECT *, json_extract(document, '$.hourly.time[*]') AS times,
        json_extract(document, '$.hourly.temperature_2m[*]') AS degrees,
        json_extract(document, '$.hourly.precipitation[*]') AS millimetres,
        json_type(document, ['$.hourly.time', '$.hourly.temperature_2m', '$.hourly.precipitation'])
            AS kinds
    FROM documents
)
SELECT response_id, site_id, fetched_at, times, degrees, millimetres,
    CASE
        WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN kinds IS DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY']
            OR len(times) + len(degrees) + len(millimetres) = 0 THEN 'no_hourly'
        WHEN len(times) <> len(degrees) OR len(times) <> len(millimetres) THEN 'unequal_lists'
        WHEN len(list_filter(times, lambda stamp: (stamp ->> '$') IS DISTINCT FROM
                strftime(try_strptime(stamp ->> '$', '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M'))) > 0
            OR len(list_filter(degrees || millimetres, lambda reading:
                json_type(reading) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))) > 0
            THEN 'bad_value'
        ELSE 'ok'
    END AS status
FROM lists
