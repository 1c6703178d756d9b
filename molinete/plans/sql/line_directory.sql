-- uses: served_trips
WITH voted AS (
    SELECT *,
        count(tipo_transporte) OVER (PARTITION BY nombre_empresa, linea, tipo_transporte)
            AS mode_votes,
        count(*) OVER (PARTITION BY nombre_empresa, linea, provincia) AS province_votes
    FROM served_trips
)
SELECT nombre_empresa, linea, min(dia_transporte) AS first_day, max(dia_transporte) AS last_day,
    count(DISTINCT dia_transporte) AS n_days, sum(cantidad)::BIGINT AS pasajeros,
    first(tipo_transporte ORDER BY mode_votes DESC, tipo_transporte) AS tipo_transporte,
    first(provincia ORDER BY province_votes DESC, provincia) AS provincia
FROM voted GROUP BY nombre_empresa, linea
