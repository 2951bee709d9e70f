-- uses: weather_forward_fill
SELECT flight_id, count(observed_at) AS reading_count, max(observed_at) AS latest_observed_at,
    avg(wind_speed_kmph) AS wind_mean, max(wind_speed_kmph) AS wind_max,
    sum(precip_mm) AS precip_sum, max(precip_mm) AS precip_max,
    CASE WHEN precip_max > 50 THEN 'very_heavy' WHEN precip_max > 7.6 THEN 'heavy'
        WHEN precip_max > 2.5 THEN 'moderate' WHEN precip_max > 0.2 THEN 'light' ELSE 'none' END AS rain_intensity
FROM flights LEFT JOIN weather_forward_fill
    ON iata_code = origin AND epoch_us(sched_dep) - epoch_us(observed_at) BETWEEN 0 AND 5 * 3600e6
GROUP BY flight_id
