SELECT iata_code, observed_at,
    last_value(visibility IGNORE NULLS) OVER past AS visibility_km,
    last_value(precipitation IGNORE NULLS) OVER past AS precip_mm,
    last_value(precipitation_probability IGNORE NULLS) OVER past AS precip_prob_pct,
    last_value(if(wind_speed <= 100, wind_speed, NULL) IGNORE NULLS) OVER past AS wind_speed_kmph,
    last_value(wind_direction IGNORE NULLS) OVER past AS wind_dir_deg,
    last_value(temperature IGNORE NULLS) OVER past AS temp_c,
    last_value(humidity IGNORE NULLS) OVER past AS humidity_pct,
    last_value(pressure IGNORE NULLS) OVER past AS pressure_mb,
    last_value(cloud_cover IGNORE NULLS) OVER past AS cloud_cover_pct
FROM $1
WINDOW past AS (PARTITION BY iata_code ORDER BY observed_at)
