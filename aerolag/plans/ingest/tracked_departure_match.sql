-- uses: tracked_flight_ingest
SELECT record_id, flight_id, sched_dep, delay_min AS stored_delay_min,
    trunc((epoch_us(t.actual_dep) - epoch_us(sched_dep)) / 1e6)::BIGINT AS takeoff_lag_seconds
FROM tracked_flight_ingest t LEFT JOIN flights f
    ON lower(t.flight_number) = lower(f.flight_number) AND lower(t.origin) = lower(f.origin)
    AND lower(t.dest) = lower(f.dest) AND abs(epoch_us(t.actual_dep) - epoch_us(sched_dep)) <= 7200e6
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY abs(epoch_us(t.actual_dep) - epoch_us(sched_dep)), sched_dep, flight_id) = 1
