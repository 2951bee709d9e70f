WITH RECURSIVE deliveries AS (
    SELECT DISTINCT delivery_id, chat_message_id, sender, received_at, message_type, body_text, button_id
    FROM chat_events WHERE chat_message_id IS NOT NULL
), kept AS (
    (SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY chat_message_id ORDER BY received_at, delivery_id) = 1)
    UNION ALL
    (SELECT d.* FROM kept k JOIN deliveries d
        ON d.chat_message_id = k.chat_message_id AND d.received_at >= k.received_at + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY d.chat_message_id ORDER BY d.received_at, d.delivery_id) = 1)
)
SELECT * FROM kept
