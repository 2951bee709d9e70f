-- uses: clean_flights = cleaned(flights)
SELECT flight_id, airline_name, route, sched_dep, delay_min,
    (delay_min > 15)::INT AS is_delayed,
    (delay_min > 30)::INT AS is_severe,
    if(sched_dep < TIMESTAMPTZ '2025-11-01 00:00:00+00', 'train', 'test') AS split_name
FROM clean_flights
WHERE delay_min IS NOT NULL
