-- uses: named_trips
-- The records that the dashboard counts.
SELECT *, date_trunc('month', dia_transporte)::DATE AS month_start FROM named_trips WHERE NOT boat
