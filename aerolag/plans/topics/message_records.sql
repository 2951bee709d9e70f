-- uses: parsed_messages
SELECT message_id, (generate_subscripts(records, 1) - 1)::INT AS record_pos, topic, published_at, unnest(records) AS r
FROM parsed_messages
