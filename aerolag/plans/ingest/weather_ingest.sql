WITH answered_days AS (
    SELECT * EXCLUDE (day_list), (generate_subscripts(day_list, 1) - 1)::INT AS day_pos, unnest(day_list) AS d
    FROM weather_responses
), answered_hours AS (
    SELECT *, (generate_subscripts(d.hour_list, 1) - 1)::INT AS hour_pos, unnest(d.hour_list) AS h FROM answered_days
)
SELECT response_id, day_pos, hour_pos, resolved_address, icao_code, iata_code,
    try_strptime(d.day_text || ' ' || h.time_text, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS observed_at,
    h.visibility, h.precip AS precipitation, h.precipprob AS precipitation_probability, h.windspeed AS wind_speed,
    try_cast(round(h.winddir) AS INT) AS wind_direction, h.temperature, h.humidity, h.pressure,
    h.cloudcover AS cloud_cover
FROM answered_hours
