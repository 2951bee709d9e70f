-- uses: clean_flights = cleaned(flights)
SELECT flight_id, flight_number, airline_name, airline_iata, origin, dest, sched_dep, sched_arr,
    dep_dow, dep_month, dep_hour, time_block, route, unique_key
FROM clean_flights
