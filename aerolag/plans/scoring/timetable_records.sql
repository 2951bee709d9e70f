-- uses: daily_flight_ingest
SELECT *, response_id AS message_id, 'flights' AS topic FROM daily_flight_ingest
