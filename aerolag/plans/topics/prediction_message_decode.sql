-- uses: message_records
SELECT message_id, record_pos, published_at,
    r->>'unique_key' AS unique_key,
    try_cast(r->>'stage' AS INT) AS stage,
    try_cast(r->>'prediction' AS INT) AS prediction,
    try_cast(r->>'timestamp' AS TIMESTAMPTZ) AS predicted_at
FROM message_records
WHERE topic = 'predictions'
