-- uses: serving_table
SELECT * FROM serving_table
WHERE dia_transporte BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
    AND provincia = 'Buenos Aires' AND jurisdiccion = 'CABA'
