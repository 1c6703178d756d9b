-- uses: trips_clean weather_daily
WITH first_week AS (
    FROM weather_daily WHERE dia_transporte BETWEEN DATE '2025-01-01' AND DATE '2025-01-07'
)
SELECT * FROM trips_clean LEFT JOIN first_week USING (dia_transporte)
WHERE upper(provincia) = 'BUENOS AIRES' AND EXISTS (FROM first_week)
