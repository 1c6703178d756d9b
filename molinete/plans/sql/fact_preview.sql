-- uses: fact_table_load
SELECT (row_number() OVER (ORDER BY dia_transporte, nombre_empresa NULLS LAST, linea NULLS LAST,
    tipo_transporte NULLS LAST, jurisdiccion, provincia, municipio, cantidad))::INT AS row_no, *
FROM fact_table_load QUALIFY row_no <= 5
