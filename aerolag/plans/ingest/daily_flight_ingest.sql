-- uses: answered_flights
SELECT * EXCLUDE (feed, has_time) FROM answered_flights WHERE feed = 'daily' AND has_time
