WITH used(source_column, airport_code, id) AS (
    SELECT 'flights.origin', origin, flight_id FROM flights
    UNION SELECT 'flights.dest', dest, flight_id FROM flights
    UNION SELECT 'weather_hours.iata_code', iata_code, weather_id FROM weather_hours
    UNION SELECT 'weather_hours.icao_code', icao_code, weather_id FROM weather_hours
    UNION SELECT 'tracked_flights.orig_iata', orig_iata, record_id FROM tracked_flights
    UNION SELECT 'tracked_flights.dest_iata', dest_iata, record_id FROM tracked_flights
)
SELECT source_column, airport_code, count(*) AS row_count, min(id) AS first_id
FROM used
WHERE airport_code IS NOT NULL AND if(source_column = 'weather_hours.icao_code',
    airport_code NOT IN (SELECT icao_code FROM airports), airport_code NOT IN (SELECT iata_code FROM airports))
GROUP BY ALL
