-- uses: place_spellings
SELECT p.as_province AS provincia, m.tidy AS municipio, min(s.site_id) AS site_id
FROM weather_sites s
JOIN place_spellings p ON p.raw_name = s.provincia
JOIN place_spellings m ON m.raw_name = s.municipio
GROUP BY ALL
