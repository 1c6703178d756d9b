-- Every raw record, with its day if that is real, its whole passengers and whether it is a boat's.
SELECT *,
    CASE WHEN regexp_full_match(dia_transporte, '\d{1,2}/\d{1,2}/\d{4}')
        AND NOT ends_with(dia_transporte, '0000')
        THEN try_strptime(dia_transporte, '%d/%m/%Y')::DATE END AS day,
    CASE WHEN isfinite(cantidad) THEN trunc(cantidad)::BIGINT ELSE 0 END AS passengers,
    coalesce(contains(lower(tipo_transporte), 'lancha'), false) AS boat
FROM trips
