SELECT *,
    CASE WHEN unique_key IS NOT NULL THEN if(origin_wind_speed_kmph > 50, 2, 1) END AS stage,
    CASE stage WHEN 1 THEN 0 WHEN 2 THEN if(round(
        0.4 * origin_wind_speed_kmph + 0.3 * origin_precip_prob_pct + 0.3 * origin_cloud_cover_pct, 6) > 60, 1, 0)
    END AS prediction,
    if(unique_key IS NULL, 'missing_key', NULL) AS error_reason
FROM $1
