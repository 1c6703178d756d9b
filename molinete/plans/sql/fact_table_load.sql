-- uses: trips_clean weather_daily
SELECT * FROM trips_clean LEFT JOIN weather_daily USING (dia_transporte)
WHERE EXISTS (FROM weather_daily)
