-- uses: flight_message_decode
WITH changes AS (
    SELECT * EXCLUDE (message_id, record_pos, topic, published_at), message_id AS last_message_id
    FROM flight_message_decode
    WHERE flight_number IS NOT NULL AND airline_name IS NOT NULL AND airline_icao IS NOT NULL
        AND airline_iata IS NOT NULL AND sched_dep IS NOT NULL
        AND origin IN (SELECT iata_code FROM airports) AND dest IN (SELECT iata_code FROM airports)
    QUALIFY row_number() OVER (
        PARTITION BY flight_number, sched_dep, origin, dest ORDER BY message_id DESC, record_pos DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT * EXCLUDE (flight_id), NULL FROM flights ANTI JOIN changes USING (flight_number, sched_dep, origin, dest)
