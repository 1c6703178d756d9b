-- uses: site_weather_daily
SELECT * EXCLUDE (site_id, response_id) FROM site_weather_daily
WHERE site_id = (
    SELECT min(site_id) FROM weather_sites WHERE latitude = -34.6037 AND longitude = -58.3816)
