-- uses: weather_ingest
SELECT *, response_id AS message_id, [day_pos, hour_pos] AS record_pos FROM weather_ingest
