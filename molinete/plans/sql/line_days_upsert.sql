-- uses: line_day_totals newest_revisions
SELECT dia_transporte, nombre_empresa, linea, coalesce(r.pasajeros, t.pasajeros) AS pasajeros,
    revision_id,
    CASE WHEN revision_id IS NULL THEN 'kept' WHEN t.pasajeros IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM line_day_totals t FULL JOIN newest_revisions r USING (dia_transporte, nombre_empresa, linea)
