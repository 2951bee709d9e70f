-- uses: flight_weather_merge
SELECT flight_id, route,
    origin_temp_c - dest_temp_c AS temp_diff,
    origin_visibility_km - dest_visibility_km AS visibility_diff,
    origin_wind_speed_kmph - dest_wind_speed_kmph AS wind_speed_diff,
    origin_precip_prob_pct - dest_precip_prob_pct AS precip_prob_diff,
    0.4 * origin_wind_speed_kmph + 0.3 * origin_precip_prob_pct + 0.3 * origin_cloud_cover_pct AS origin_weather_index,
    0.4 * dest_wind_speed_kmph + 0.3 * dest_precip_prob_pct + 0.3 * dest_cloud_cover_pct AS dest_weather_index
FROM flight_weather_merge
