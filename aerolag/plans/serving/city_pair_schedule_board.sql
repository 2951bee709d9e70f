-- uses: city_departures
SELECT flight_id, origin_city, dest_city, dep_date,
    row_number() OVER (
        PARTITION BY origin_city, dest_city, dep_date ORDER BY sched_dep, airline_name, flight_id)::INT AS board_pos,
    dep_time, flight_number, airline_name, airline_iata, origin, origin_airport, dest, dest_airport
FROM city_departures
