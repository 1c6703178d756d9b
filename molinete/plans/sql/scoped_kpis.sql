-- uses: scoped_demand
-- The headline numbers of every scope, including those that are reported even when empty.
WITH demand AS (
    SELECT {kind: kind, name: name, part: part} AS scope, * FROM scoped_demand
), scopes AS (
    SELECT scope FROM demand
    UNION SELECT {kind: unnest(['country', 'slice']), name: NULL, part: NULL}
    UNION SELECT {kind: 'view', name: view_id::VARCHAR, part: NULL} FROM saved_views
), days AS (
    SELECT scope, dia_transporte, lluvia, temp_max, sum(pasajeros) AS total FROM demand GROUP BY ALL
), thresholds AS (
    SELECT scope, if(max(temp_max) > 30, 30, round(quantile_cont(temp_max, 0.8), 9)) AS umbral
    FROM days GROUP BY ALL
), means AS (
    SELECT scope, umbral,
        avg(total) FILTER (lluvia > 0) AS d_lluvia, avg(total) FILTER (lluvia = 0) AS d_seco,
        avg(total) FILTER (temp_max >= umbral) AS d_calor,
        avg(total) FILTER (temp_max < umbral) AS d_fresco,
        avg(total) FILTER (isodow(dia_transporte) >= 6) AS p_fin,
        avg(total) FILTER (isodow(dia_transporte) < 6) AS p_lab
    FROM days JOIN thresholds USING (scope) GROUP BY ALL
), leaders AS (
    SELECT scope, nombre_empresa, sum(pasajeros) AS total,
        sum(sum(pasajeros)) OVER (PARTITION BY scope) AS everyone
    FROM demand GROUP BY scope, nombre_empresa
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY total DESC, nombre_empresa) = 1
)
SELECT scope, d_lluvia, d_seco,
    if(d_lluvia IS NOT NULL AND d_seco > 0, 100 * (d_lluvia - d_seco) / d_seco, 0) AS imp_lluvia,
    umbral, d_calor, d_fresco,
    if(d_calor IS NOT NULL AND d_fresco > 0, 100 * (d_calor - d_fresco) / d_fresco, 0) AS imp_calor,
    p_fin, p_lab,
    if(p_fin IS NOT NULL AND p_lab > 0, 100 * (p_fin - p_lab) / p_lab, 0) AS imp_finde,
    coalesce(nombre_empresa, 'Sin Datos') AS top_empresa,
    coalesce(total, 0)::BIGINT AS pasajeros_top,
    if(everyone > 0, 100 * total / everyone, 0) AS cuota
FROM scopes LEFT JOIN means USING (scope) LEFT JOIN leaders USING (scope)
