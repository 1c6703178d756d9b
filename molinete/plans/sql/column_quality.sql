WITH cells AS (
    FROM (SELECT * EXCLUDE (cantidad) FROM trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (received_at))))
)
SELECT date_trunc('month', received_at)::DATE AS month_start, column_name, count(*) AS n_rows,
    count(*) - count(text) AS n_null,
    count(*) FILTER (regexp_full_match(text, '[\p{Z}\t-\r\x85]*')) AS n_blank,
    count(*) FILTER (regexp_matches(text, '^$|^[\p{Z}\t-\r\x85]|[\p{Z}\t-\r\x85]$')) - n_blank
        AS n_padded,
    count(*) FILTER (regexp_matches(text, 'ï¿½|\x{FFFD}')) AS n_garbled,
    count(DISTINCT text) AS n_distinct
FROM cells GROUP BY 1, 2
