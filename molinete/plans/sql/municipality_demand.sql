-- uses: served_trips
SELECT provincia, municipio, sum(cantidad)::BIGINT AS pasajeros,
    count(DISTINCT dia_transporte) AS n_days, pasajeros / n_days AS daily_mean,
    count(DISTINCT nombre_empresa) AS n_operators,
    count(DISTINCT (nombre_empresa, linea)) AS n_lines,
    if(sum(pasajeros) OVER province > 0, 100 * pasajeros / sum(pasajeros) OVER province, 0) AS cuota
FROM served_trips GROUP BY provincia, municipio WINDOW province AS (PARTITION BY provincia)
