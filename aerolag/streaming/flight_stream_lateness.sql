-- uses: flight_message_decode
WITH compared AS (
    SELECT *, max(sched_dep) OVER (
        PARTITION BY topic ORDER BY message_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 1 MINUTE AS watermark
    FROM flight_message_decode
)
SELECT topic, published_at::DATE AS published_on,
    CASE WHEN sched_dep IS NULL THEN 'no_time'
        WHEN watermark IS NULL OR sched_dep >= watermark THEN 'on_time'
        WHEN sched_dep >= watermark - INTERVAL 1 HOUR THEN 'up_to_1h'
        WHEN sched_dep >= watermark - INTERVAL 24 HOUR THEN 'up_to_24h'
        ELSE 'over_24h' END AS lateness,
    count(*) AS record_count
FROM compared GROUP BY ALL
