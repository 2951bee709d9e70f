-- uses: weather_message_decode
WITH batched AS (
    SELECT *, max(published_at::DATE) OVER (ORDER BY message_id) AS batch
    FROM weather_message_decode WHERE iata_code IS NOT NULL AND observed_at IS NOT NULL
), timely AS (
    FROM batched
    WINDOW earlier AS (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY coalesce(observed_at >= max(observed_at) OVER earlier - INTERVAL 24 HOUR, true)
), readings AS (
    FROM timely
    QUALIFY row_number() OVER (PARTITION BY iata_code, observed_at ORDER BY message_id DESC, record_pos DESC) = 1
), hazards AS (
    SELECT iata_code, 'low_visibility' AS hazard, observed_at, visibility AS value FROM readings WHERE visibility < 2
    UNION ALL
    SELECT iata_code, 'high_wind', observed_at, wind_speed FROM readings WHERE wind_speed > 50 AND wind_speed <= 100
), chained AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY iata_code, hazard ORDER BY observed_at) AS spell_no
    FROM (
        SELECT *, observed_at > lag(observed_at) OVER series + INTERVAL 1 HOUR AS begins
        FROM hazards WINDOW series AS (PARTITION BY iata_code, hazard ORDER BY observed_at)
    )
)
SELECT iata_code, hazard, min(observed_at) AS spell_start, max(observed_at) AS spell_end, count(*) AS reading_count,
    if(hazard = 'high_wind', max(value), min(value)) AS worst_value,
    max(observed_at) < (SELECT max(observed_at) FROM batched) - INTERVAL 25 HOUR AS is_closed
FROM chained GROUP BY iata_code, hazard, spell_no
