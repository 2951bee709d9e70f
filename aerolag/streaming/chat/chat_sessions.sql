-- uses: chat_message_dedup
WITH flagged AS (
    SELECT *, if(received_at < lag(received_at) OVER (PARTITION BY sender ORDER BY received_at) + INTERVAL 10 MINUTE,
        0, 1) AS begins
    FROM chat_message_dedup WHERE sender IS NOT NULL
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY sender ORDER BY received_at) AS visit_no FROM flagged
)
SELECT sender, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS message_count,
    count(*) FILTER (message_type = 'interactive') AS click_count,
    max(CASE WHEN message_type IS DISTINCT FROM 'interactive' THEN 0 WHEN button_id = 'btn_yes' THEN 1
        WHEN starts_with(button_id, 'sel_origin_') THEN 2 WHEN starts_with(button_id, 'sel_dest_') THEN 3
        WHEN starts_with(button_id, 'sel_airline_') THEN 4 WHEN starts_with(button_id, 'sel_time_') THEN 5
        ELSE 0 END) AS furthest_step
FROM numbered GROUP BY sender, visit_no
