-- uses: parsed_messages
WITH covered AS (
    SELECT 'pending' AS marker, * FROM parsed_messages
    UNION ALL
    SELECT '1767168600000', * FROM parsed_messages WHERE published_at >= TIMESTAMPTZ '2025-12-31 08:08:00+00'
)
SELECT marker, topic, count(*) AS message_count, sum(coalesce(len(records), 0))::BIGINT AS record_count,
    min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM covered GROUP BY ALL
