-- uses: weather_message_decode
SELECT iata_code, date_trunc('hour', observed_at) AS hour_start, count(*) AS record_count,
    min(wind_speed) FILTER (wind_speed <= 100) AS wind_min,
    max(wind_speed) FILTER (wind_speed <= 100) AS wind_max,
    avg(wind_speed) FILTER (wind_speed <= 100) AS wind_mean,
    min(visibility) AS visibility_min, max(precipitation) AS precipitation_max, max(published_at) AS last_published_at
FROM weather_message_decode
WHERE iata_code IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
