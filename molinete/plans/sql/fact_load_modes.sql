-- uses: fact_table_load
-- For each load: whether it succeeds, and how many copies of either half the table then holds.
WITH halves AS (
    SELECT count(*) FILTER (early) AS a_rows, coalesce(sum(cantidad) FILTER (early), 0) AS a_sum,
        count(*) FILTER (NOT early) AS b_rows,
        coalesce(sum(cantidad) FILTER (NOT early), 0) AS b_sum,
        (a_rows = 0)::INT AS b_first
    FROM (SELECT cantidad, dia_transporte < DATE '2025-07-01' AS early FROM fact_table_load)
), loads AS (
    SELECT *, unnest([
        {load_no: 1, load_mode: 'fail', succeeded: a_rows > 0, a: 1, b: 0},
        {load_no: 2, load_mode: 'fail', succeeded: a_rows = 0 AND b_rows > 0, a: 1, b: b_first},
        {load_no: 3, load_mode: 'append', succeeded: b_rows > 0, a: 1, b: b_first + 1},
        {load_no: 4, load_mode: 'append', succeeded: b_rows > 0, a: 1, b: b_first + 2},
        {load_no: 5, load_mode: 'replace', succeeded: false, a: 1, b: b_first + 2},
        {load_no: 6, load_mode: 'replace', succeeded: b_rows > 0, a: (b_rows = 0)::INT, b: 1}
    ], recursive := true)
    FROM halves
)
SELECT load_no, load_mode, succeeded, a * a_rows + b * b_rows AS n_rows,
    (a * a_sum + b * b_sum)::BIGINT AS pasajeros
FROM loads
