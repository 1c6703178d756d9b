-- uses: place_spellings
SELECT t.provincia AS raw_name, s.tidy AS clean_name, s.as_province AS provincia, count(*) AS n_rows
FROM trips t JOIN place_spellings s ON s.raw_name = coalesce(t.provincia, 'Desconocida')
GROUP BY ALL
