-- uses: remaining = still_leaving(schedule_requests)
SELECT request_id, count(flight_id) OVER (PARTITION BY request_id) AS flight_count,
    flight_id AS next_flight_id, flight_number AS next_flight_number, f.airline_name AS next_airline_name,
    sched_dep AS next_sched_dep, max(sched_dep) OVER (PARTITION BY request_id) AS last_sched_dep
FROM schedule_requests LEFT JOIN remaining f USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sched_dep, f.airline_name, flight_id) = 1
