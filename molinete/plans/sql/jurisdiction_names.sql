WITH steps AS (
    SELECT raw_name, n_rows,
        regexp_replace(coalesce(raw_name, 'Desconocida'),
            '^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$', '', 'g') AS trimmed,
        upper(left(trimmed, 1)) || lower(substr(trimmed, 2)) AS clean_name,
        regexp_replace(regexp_replace(clean_name, 'C\.a\.b\.a.*', 'CABA', 'gi'),
            'Desconocida|Sin Datos de Jurisdicción', 'CABA', 'gi') AS unified
    FROM (SELECT jurisdiccion AS raw_name, count(*) AS n_rows FROM trips GROUP BY ALL)
)
SELECT raw_name, clean_name,
    CASE WHEN upper(unified) = 'CABA' THEN 'CABA'
        ELSE coalesce(array_to_string(list_transform(
            regexp_extract_all(lower(unified), '\p{L}+|\P{L}+'),
            lambda run: upper(left(run, 1)) || substr(run, 2)), ''), '')
    END AS jurisdiccion,
    n_rows
FROM steps
