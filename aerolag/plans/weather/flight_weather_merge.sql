-- uses: flight_cleaning; weather_features; stored_matches = matched(flight_cleaning, weather_features)
SELECT flight_id, unique_key, airline_name, route, sched_dep, sched_arr, COLUMNS('^(origin|dest)_.*')
FROM stored_matches
