-- uses: flight_message_decode; live_flights = last_flights(flight_message_decode); live_clean = cleaned(live_flights)
-- uses: stream_weather_features; live_matches = matched(live_clean, stream_weather_features)
SELECT flight_number, sched_dep, origin, dest, unique_key, airline_name, route, sched_arr, COLUMNS('^(origin|dest)_.*')
FROM live_matches
WHERE EXISTS (FROM stream_weather_features)
