-- uses: stored_readings
SELECT flight_id, origin, sched_dep, weather_id, observed_at,
    trunc((epoch_us(observed_at) - epoch_us(sched_dep)) / 1e6)::BIGINT AS offset_seconds,
    visibility, precipitation, precipitation_probability, wind_speed, wind_direction,
    temperature, humidity, pressure, cloud_cover
FROM flights LEFT JOIN stored_readings
    ON iata_code = origin AND abs(epoch_us(observed_at) - epoch_us(sched_dep)) <= 7200e6
QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY abs(epoch_us(observed_at) - epoch_us(sched_dep)), observed_at) = 1
