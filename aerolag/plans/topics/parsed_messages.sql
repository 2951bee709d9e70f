WITH listed AS (
    SELECT DISTINCT message_id, topic, published_at,
        CASE WHEN json_valid(payload) THEN
            CASE json_type(payload) WHEN 'OBJECT' THEN [payload::JSON]
                WHEN 'ARRAY' THEN json_extract(payload, '$[*]') END
        END AS elements
    FROM topic_messages
)
SELECT message_id, topic, published_at,
    if(len([e FOR e IN elements IF coalesce(json_type(e), '') <> 'OBJECT']) = 0, elements, NULL) AS records
FROM listed
