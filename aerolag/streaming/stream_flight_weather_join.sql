-- uses: flight_message_decode; live_flights = last_flights(flight_message_decode); weather_message_decode
WITH readings AS (
    SELECT * FROM weather_message_decode
    QUALIFY row_number() OVER (PARTITION BY iata_code, observed_at ORDER BY message_id DESC, record_pos DESC) = 1
)
SELECT flight_number, sched_dep, origin, dest,
    count(observed_at) OVER (PARTITION BY f.message_id, f.record_pos) AS candidate_count,
    observed_at, wind_speed, visibility, precipitation
FROM live_flights f LEFT JOIN readings
    ON iata_code = origin AND abs(epoch_us(observed_at) - epoch_us(sched_dep)) <= 7200e6
QUALIFY row_number() OVER (
    PARTITION BY f.message_id, f.record_pos ORDER BY abs(epoch_us(observed_at) - epoch_us(sched_dep)), observed_at) = 1
