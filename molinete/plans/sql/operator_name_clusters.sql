-- uses: served_trips
WITH RECURSIVE operators AS (
    SELECT nombre_empresa, count(*) AS n_rows,
        regexp_replace(translate(lower(nombre_empresa), 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]', '', 'g')
            AS skeleton
    FROM served_trips WHERE nombre_empresa <> 'None' GROUP BY ALL
), links AS (
    SELECT a.nombre_empresa AS one, b.nombre_empresa AS other FROM operators a JOIN operators b
        ON abs(len(a.skeleton) - len(b.skeleton)) <= 1 AND levenshtein(a.skeleton, b.skeleton) <= 1
), reachable AS (
    FROM links UNION SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT o.nombre_empresa, o.n_rows,
    first(m.nombre_empresa ORDER BY m.n_rows DESC, m.nombre_empresa) AS main_name,
    count(*) AS cluster_size
FROM operators o
JOIN reachable r ON r.one = o.nombre_empresa
JOIN operators m ON m.nombre_empresa = r.other
GROUP BY ALL
