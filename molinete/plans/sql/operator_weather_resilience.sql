-- uses: daily_mart
WITH days AS (
    SELECT nombre_empresa, dia_transporte, lluvia, temp_max, sum(pasajeros) AS total
    FROM daily_mart GROUP BY ALL
), thresholds AS (
    SELECT nombre_empresa,
        if(max(temp_max) > 30, 30, round(quantile_cont(temp_max, 0.8), 9)) AS umbral
    FROM days GROUP BY ALL
)
SELECT nombre_empresa,
    avg(total) FILTER (lluvia > 0) AS d_lluvia, avg(total) FILTER (lluvia = 0) AS d_seco,
    if(d_lluvia IS NOT NULL AND d_seco > 0, 100 * (d_lluvia - d_seco) / d_seco, 0) AS imp_lluvia,
    umbral, avg(total) FILTER (temp_max >= umbral) AS d_calor,
    avg(total) FILTER (temp_max < umbral) AS d_fresco,
    if(d_calor IS NOT NULL AND d_fresco > 0, 100 * (d_calor - d_fresco) / d_fresco, 0) AS imp_calor,
    avg(total) FILTER (isodow(dia_transporte) >= 6) AS p_fin,
    avg(total) FILTER (isodow(dia_transporte) < 6) AS p_lab,
    if(p_fin IS NOT NULL AND p_lab > 0, 100 * (p_fin - p_lab) / p_lab, 0) AS imp_finde,
    count(*) FILTER (lluvia > 0) AS wet_days, (d_seco - d_lluvia) * wet_days AS lost_passengers
FROM days JOIN thresholds USING (nombre_empresa) GROUP BY nombre_empresa, umbral
