-- uses: flight_weather_merge; flight_weather_stress; ordinal_encoding; target_encoding_apply; route_frequency
WITH assembled AS (
    SELECT m.* EXCLUDE (unique_key, route, sched_dep, sched_arr, origin_observed_at, dest_observed_at) REPLACE (
            airline_code AS airline_name,
            origin_rain_code AS origin_rain_intensity,
            dest_rain_code AS dest_rain_intensity),
        t.* EXCLUDE (flight_id, adjusted_delay_min), s.* EXCLUDE (flight_id, route), route_freq, is_busy_route
    FROM flight_weather_merge m
    JOIN ordinal_encoding o ON o.flight_id = m.flight_id
    JOIN target_encoding_apply t ON t.flight_id = m.flight_id
    JOIN flight_weather_stress s ON s.flight_id = m.flight_id
    JOIN route_frequency r ON r.route = m.route
)
SELECT flight_id, coalesce(COLUMNS(* EXCLUDE (flight_id))::DOUBLE, 0) FROM assembled
