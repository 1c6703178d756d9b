-- uses: operator_spellings
SELECT s.raw_name, s.shown AS nombre_empresa, count(*) AS n_rows,
    count(*) OVER (PARTITION BY s.shown) AS n_spellings
FROM trips t JOIN operator_spellings s ON s.raw_name IS NOT DISTINCT FROM t.nombre_empresa
GROUP BY s.raw_name, s.shown
