-- uses: served_trips
WITH totals AS (
    SELECT month_start, nombre_empresa, sum(cantidad)::BIGINT AS pasajeros,
        sum(sum(cantidad)) OVER (PARTITION BY month_start) AS everyone
    FROM served_trips GROUP BY month_start, nombre_empresa
), shares AS (
    SELECT * EXCLUDE (everyone), if(everyone > 0, 100 * pasajeros / everyone, 0) AS cuota,
        row_number() OVER (PARTITION BY month_start ORDER BY pasajeros DESC, nombre_empresa)
            AS ranking
    FROM totals
)
SELECT this.*, earlier.cuota AS previous_cuota
FROM shares this LEFT JOIN shares earlier ON earlier.nombre_empresa = this.nombre_empresa
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
