-- uses: flight_stream_upsert; current_flights = cleaned(flight_stream_upsert)
-- uses: smoothed_current = smoothed(current_flights)
SELECT * FROM smoothed_current
