-- uses: operator_spellings
WITH served AS (
    SELECT try_strptime(r.dia_transporte, '%d/%m/%Y')::DATE AS dia_transporte,
        o.shown AS nombre_empresa,
        regexp_replace(coalesce(r.linea, 'None'), 'BSAS_LINEA_', '', 'gi') AS linea, revision_id,
        CASE WHEN isfinite(cantidad) THEN trunc(cantidad)::BIGINT ELSE 0 END AS pasajeros,
        dato_preliminar, published_at
    FROM trip_revisions r
    JOIN operator_spellings o ON o.raw_name IS NOT DISTINCT FROM r.nombre_empresa
    WHERE regexp_full_match(r.dia_transporte, '\d{1,2}/\d{1,2}/\d{4}')
        AND NOT coalesce(contains(lower(tipo_transporte), 'lancha'), false)
)
SELECT * EXCLUDE (published_at) FROM served WHERE year(dia_transporte) > 0
QUALIFY row_number() OVER (PARTITION BY dia_transporte, nombre_empresa, linea
    ORDER BY published_at DESC, revision_id DESC) = 1
