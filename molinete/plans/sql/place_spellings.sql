-- Every raw place name, tidied, and as the province that it would stand for.
WITH raw AS (
    SELECT unnest([provincia, municipio]) AS raw_name FROM trips
    UNION SELECT unnest([provincia, municipio]) FROM weather_sites
    UNION SELECT unnest(['Desconocida', 'Desconocido'])
), tidied AS (
    SELECT raw_name,
        regexp_replace(raw_name, '^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$', '', 'g') AS trimmed,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(lower(trimmed), '\p{L}+|\P{L}+'),
            lambda run: upper(left(run, 1)) || substr(run, 2)), ''), '') AS tidy
    FROM raw WHERE raw_name IS NOT NULL
)
SELECT raw_name, tidy,
    tidy.regexp_replace('.*Aut.*Buenos.*', 'Buenos Aires', 'gi')
        .regexp_replace('C\.a\.b\.a.*', 'Buenos Aires', 'gi')
        .regexp_replace('^CABA$', 'Buenos Aires', 'gi')
        .regexp_replace('.*Entre R.*', 'Entre Ríos', 'gi')
        .regexp_replace('.*R.*o N.*', 'Río Negro', 'gi')
        .regexp_replace('.*Neuqu.*', 'Neuquén', 'gi')
        .regexp_replace('Tucuman', 'Tucumán', 'gi')
        .regexp_replace('Cordoba', 'Córdoba', 'gi')
        .regexp_replace('Jn', 'Buenos Aires', 'gi')
        .regexp_replace('Desconocida', 'Buenos Aires', 'gi')
        .regexp_replace('Sin Datos de Provincia', 'Buenos Aires', 'gi') AS as_province
FROM tidied
