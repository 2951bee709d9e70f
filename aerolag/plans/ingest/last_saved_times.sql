-- uses: tracked_flight_ingest
SELECT iata_code, icao_code,
    (SELECT max(sched_dep) FROM flights WHERE origin = a.iata_code) AS last_flight_at,
    (SELECT max(observed_at) FROM weather_hours w WHERE w.icao_code = a.icao_code) AS last_weather_at,
    (SELECT max(first_seen) FROM tracked_flight_ingest WHERE origin = a.iata_code) AS last_tracked_at
FROM airports a
