-- uses: served_trips
WITH in_period AS (
    FROM served_trips WHERE dia_transporte BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
), names AS (
    SELECT 'provincia' AS selector, provincia AS choice FROM in_period
    UNION SELECT 'jurisdiccion', jurisdiccion FROM in_period WHERE provincia = 'Buenos Aires'
)
SELECT selector, (row_number() OVER (PARTITION BY selector ORDER BY choice))::INT AS option_no, choice
FROM names
UNION ALL
SELECT unnest(['periodo', 'periodo', 'provincia', 'jurisdiccion']), unnest([0, 1, 0, 0]),
    unnest([min(dia_transporte)::VARCHAR, max(dia_transporte)::VARCHAR, 'Todas', 'Todas'])
FROM served_trips HAVING count(*) > 0
