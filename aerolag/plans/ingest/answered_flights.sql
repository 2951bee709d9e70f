WITH entries AS (
    SELECT response_id, feed, (generate_subscripts(flight_list, 1) - 1)::INT AS record_pos, unnest(flight_list) AS e
    FROM flight_responses
)
SELECT feed, e.departure.scheduled_time IS NOT NULL AS has_time, response_id, record_pos,
    upper(e.flight.iata_number) AS flight_number,
    upper(e.airline.airline_name) AS airline_name,
    upper(e.airline.icao_code) AS airline_icao,
    upper(e.airline.iata_code) AS airline_iata,
    try_cast(upper(e.departure.scheduled_time) AS TIMESTAMPTZ) AS sched_dep,
    try_cast(upper(e.departure.actual_time) AS TIMESTAMPTZ) AS actual_dep,
    try_cast(upper(e.arrival.scheduled_time) AS TIMESTAMPTZ) AS sched_arr,
    try_cast(upper(e.arrival.actual_time) AS TIMESTAMPTZ) AS actual_arr,
    upper(e.departure.iata_code) AS origin,
    upper(e.arrival.iata_code) AS dest,
    nullif(e.departure.delay_min, 0) AS delay_min,
    nullif(e.flight_status, '') AS flight_status
FROM entries
WHERE dest IN (SELECT iata_code FROM airports)
