-- uses: stored_readings
WITH gaps AS (
    SELECT iata_code, observed_at AS gap_start,
        lead(observed_at) OVER (PARTITION BY iata_code ORDER BY observed_at) AS gap_end
    FROM stored_readings
    QUALIFY gap_end > gap_start + INTERVAL 1 HOUR
)
SELECT iata_code, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes,
    count(flight_id) AS unmatched_departures
FROM gaps LEFT JOIN flights
    ON origin = iata_code AND sched_dep > gap_start + INTERVAL 2 HOUR AND sched_dep < gap_end - INTERVAL 2 HOUR
GROUP BY ALL
