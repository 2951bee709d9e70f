SELECT * REPLACE (coalesce(s.precip_mm, 0) AS precip_mm, (s.wind_dir_deg % 360 + 360) % 360 AS wind_dir_deg),
    lag(wind_speed_kmph) OVER series AS wind_speed_prev1h,
    round_even(avg(wind_speed_kmph) OVER recent, 3) AS wind_speed_3h_mean,
    sum(s.precip_mm) OVER recent AS precip_3h_sum,
    round_even(avg(visibility_km) OVER recent, 3) AS visibility_3h_mean,
    if(visibility_km < 2, 1, 0) AS low_visibility_flag,
    if(wind_speed_kmph > 50, 1, 0) AS high_wind_flag,
    if(humidity_pct > 60, 1, 0) AS high_humidity_flag,
    CASE WHEN s.precip_mm > 50 THEN 'very_heavy' WHEN s.precip_mm > 7.6 THEN 'heavy'
        WHEN s.precip_mm > 2.5 THEN 'moderate' WHEN s.precip_mm > 0.2 THEN 'light' ELSE 'none' END AS rain_intensity,
    round(-wind_speed_kmph * sin(radians(s.wind_dir_deg % 360)), 9) AS wind_u,
    round(-wind_speed_kmph * cos(radians(s.wind_dir_deg % 360)), 9) AS wind_v
FROM $1 s
WINDOW series AS (PARTITION BY iata_code ORDER BY observed_at),
    recent AS (PARTITION BY iata_code ORDER BY observed_at ROWS 2 PRECEDING)
