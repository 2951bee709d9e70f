-- uses: message_records
SELECT message_id, record_pos, topic, published_at,
    r->>'flightID' AS flight_number,
    r->>'airlineName' AS airline_name,
    r->>'airlineIcaoCode' AS airline_icao,
    r->>'airlineIataCode' AS airline_iata,
    try_cast(r->>'scheduledDepartureTime' AS TIMESTAMPTZ) AS sched_dep,
    try_cast(r->>'actualDepartureTime' AS TIMESTAMPTZ) AS actual_dep,
    try_cast(r->>'scheduledArrivalTime' AS TIMESTAMPTZ) AS sched_arr,
    try_cast(r->>'actualArrivalTime' AS TIMESTAMPTZ) AS actual_arr,
    r->>'originAirportIata' AS origin,
    r->>'destinationAirportIata' AS dest,
    try_cast(r->>'delay' AS INT) AS delay_min,
    r->>'status' AS flight_status
FROM message_records
WHERE topic IN ('flights', 'historical_flights')
