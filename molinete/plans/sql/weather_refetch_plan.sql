-- uses: response_hours
WITH wanted AS (
    SELECT site_id, latitude, longitude, DATE '2025-01-01' + unnest(range(365))::INT AS dia_transporte
    FROM weather_sites
), uncovered AS (
    SELECT *, dia_transporte
        - (row_number() OVER (PARTITION BY site_id ORDER BY dia_transporte))::INT AS run
    FROM wanted ANTI JOIN response_hours USING (site_id, dia_transporte)
)
SELECT site_id, min(dia_transporte) AS start_date, max(dia_transporte) AS end_date,
    count(*)::INT AS n_days, latitude, longitude
FROM uncovered GROUP BY site_id, latitude, longitude, run
