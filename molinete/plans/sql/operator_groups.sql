-- uses: served_trips
WITH RECURSIVE operators AS (
    SELECT nombre_empresa, sum(cantidad) AS total
    FROM served_trips WHERE nombre_empresa <> 'None' GROUP BY ALL
), runs AS (
    SELECT provincia, municipio, linea, nombre_empresa FROM served_trips
    WHERE 'None' NOT IN (nombre_empresa, linea) AND municipio NOT IN ('Desconocido', '')
    GROUP BY ALL HAVING count(DISTINCT dia_transporte) >= 20
), links AS (
    SELECT DISTINCT a.nombre_empresa AS one, b.nombre_empresa AS other
    FROM runs a JOIN runs b USING (provincia, municipio, linea)
), reachable AS (
    SELECT nombre_empresa AS one, nombre_empresa AS other FROM operators
    UNION SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT one AS nombre_empresa, min(other) AS group_name, count(*) AS group_size,
    sum(total)::BIGINT AS group_passengers
FROM reachable JOIN operators ON operators.nombre_empresa = other
GROUP BY one
