-- uses: labelled_flight_split; flight_weather_merge; flight_cleaning
SELECT origin, coalesce(origin_rain_intensity, 'unknown') AS rain_intensity,
    coalesce(origin_high_wind_flag, 0) AS high_wind_flag,
    coalesce(origin_low_visibility_flag, 0) AS low_visibility_flag,
    count(*) AS flight_count, avg(delay_min) AS mean_delay,
    avg(is_delayed) AS delayed_share, avg(is_severe) AS severe_share
FROM labelled_flight_split JOIN flight_weather_merge USING (flight_id) JOIN flight_cleaning USING (flight_id)
GROUP BY ALL
