-- uses: province_mode_days
SELECT provincia, tipo_transporte, isodow(dia_transporte) >= 6 AS es_finde, count(*) AS n_days,
    if(n_days >= 3 AND least(count(DISTINCT total), count(DISTINCT lluvia)) > 1,
        corr(total, lluvia), NULL) AS rain_corr,
    if(n_days >= 3 AND least(count(DISTINCT total), count(DISTINCT temp_max)) > 1,
        corr(total, temp_max), NULL) AS temp_corr
FROM province_mode_days WHERE lluvia IS NOT NULL AND temp_max IS NOT NULL GROUP BY 1, 2, 3
