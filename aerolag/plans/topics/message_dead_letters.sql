-- uses: parsed_messages; flight_message_decode; weather_message_decode; prediction_message_decode
WITH checked AS (
    SELECT message_id, record_pos, topic, [
        if(flight_number IS NULL, 'flightID', NULL), if(airline_name IS NULL, 'airlineName', NULL),
        if(airline_icao IS NULL, 'airlineIcaoCode', NULL), if(airline_iata IS NULL, 'airlineIataCode', NULL),
        if(sched_dep IS NULL, 'scheduledDepartureTime', NULL), if(origin IS NULL, 'originAirportIata', NULL),
        if(dest IS NULL, 'destinationAirportIata', NULL)] AS findings
    FROM flight_message_decode
    UNION ALL
    SELECT message_id, record_pos, 'weather', [
        if(resolved_address IS NULL, 'location', NULL), if(icao_code IS NULL, 'icao_code', NULL),
        if(iata_code IS NULL, 'iata_code', NULL), if(observed_at IS NULL, 'datetime', NULL)]
    FROM weather_message_decode
    UNION ALL
    SELECT message_id, record_pos, 'predictions', [
        if(unique_key IS NULL, 'unique_key', NULL), if(stage IS NULL, 'stage', NULL),
        if(prediction IS NULL, 'prediction', NULL), if(predicted_at IS NULL, 'timestamp', NULL)]
    FROM prediction_message_decode
)
SELECT message_id, record_pos, topic, 'bad_record' AS reason, [f FOR f IN findings IF f IS NOT NULL] AS bad_fields
FROM checked WHERE len(bad_fields) > 0
UNION ALL
SELECT message_id, -1, topic, if(records IS NULL, 'unreadable', 'empty'), []
FROM parsed_messages
WHERE topic IN ('flights', 'historical_flights', 'weather', 'predictions') AND coalesce(len(records), 0) = 0
