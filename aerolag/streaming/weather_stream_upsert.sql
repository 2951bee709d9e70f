-- uses: weather_message_decode
WITH changes AS (
    SELECT * EXCLUDE (message_id, record_pos, published_at), message_id AS last_message_id
    FROM weather_message_decode
    WHERE resolved_address IS NOT NULL AND observed_at IS NOT NULL
        AND icao_code IN (SELECT icao_code FROM airports) AND iata_code IN (SELECT iata_code FROM airports)
    QUALIFY row_number() OVER (
        PARTITION BY resolved_address, icao_code, iata_code, observed_at ORDER BY message_id DESC, record_pos DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT * EXCLUDE (weather_id), NULL
FROM weather_hours ANTI JOIN changes USING (resolved_address, icao_code, iata_code, observed_at)
