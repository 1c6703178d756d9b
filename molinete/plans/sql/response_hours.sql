-- uses: checked_responses
-- The hours of the usable responses, with readings in whole millionths.
SELECT response_id, site_id, fetched_at, left(stamp ->> '$', 10)::DATE AS dia_transporte,
    round((warmth ->> '$')::DOUBLE * 1e6) AS degrees,
    round((rain ->> '$')::DOUBLE * 1e6) AS millimetres
FROM (
    SELECT response_id, site_id, fetched_at,
        unnest(times) AS stamp, unnest(degrees) AS warmth, unnest(millimetres) AS rain
    FROM checked_responses WHERE status = 'ok'
)
WHERE (stamp ->> '$') IS NOT NULL
