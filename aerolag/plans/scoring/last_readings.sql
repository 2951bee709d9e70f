SELECT * FROM $1
WHERE icao_code IS NOT NULL AND iata_code IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iata_code, observed_at ORDER BY message_id DESC, record_pos DESC) = 1
