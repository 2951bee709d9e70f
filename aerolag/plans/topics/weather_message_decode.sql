-- uses: message_records
SELECT message_id, record_pos, published_at,
    r->>'location' AS resolved_address,
    r->>'icao_code' AS icao_code,
    r->>'iata_code' AS iata_code,
    try_cast(r->>'datetime' AS TIMESTAMPTZ) AS observed_at,
    try_cast(r->>'visibility' AS DOUBLE) AS visibility,
    try_cast(r->>'precipitation' AS DOUBLE) AS precipitation,
    try_cast(r->>'precipitation_probability' AS DOUBLE) AS precipitation_probability,
    try_cast(r->>'wind_speed' AS DOUBLE) AS wind_speed,
    try_cast(r->>'wind_direction' AS INT) AS wind_direction,
    try_cast(r->>'temperature' AS DOUBLE) AS temperature,
    try_cast(r->>'humidity' AS DOUBLE) AS humidity,
    try_cast(r->>'pressure' AS DOUBLE) AS pressure,
    try_cast(r->>'cloud_cover' AS DOUBLE) AS cloud_cover
FROM message_records
WHERE topic = 'weather'
