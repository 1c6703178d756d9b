-- uses: province_mode_days
WITH matched AS (
    SELECT provincia, tipo_transporte, wet.dia_transporte, wet.total, avg(dry.total) AS expectation
    FROM province_mode_days wet JOIN province_mode_days dry USING (provincia, tipo_transporte)
    WHERE wet.lluvia > 0 AND dry.lluvia = 0
        AND strftime(wet.dia_transporte, '%Y %m %a') = strftime(dry.dia_transporte, '%Y %m %a')
    GROUP BY ALL
)
SELECT provincia, tipo_transporte, count(*) AS n_days, sum(total)::BIGINT AS observed,
    sum(expectation) AS expected,
    if(expected > 0, 100 * (observed - expected) / expected, 0) AS impact
FROM matched GROUP BY 1, 2
