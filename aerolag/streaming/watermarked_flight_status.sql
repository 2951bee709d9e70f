-- uses: flight_message_decode
WITH batched AS (
    SELECT *, max(published_at::DATE) OVER (ORDER BY message_id) AS batch
    FROM flight_message_decode
    WHERE topic = 'flights'
        AND flight_number IS NOT NULL AND sched_dep IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
), judged AS (
    SELECT *, coalesce(sched_dep < max(sched_dep) OVER earlier - INTERVAL 1 MINUTE, false) AS is_late
    FROM batched WINDOW earlier AS (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT flight_number, sched_dep, origin, dest,
    if(is_late, NULL, delay_min) AS delay_min,
    if(is_late, NULL, flight_status) AS flight_status,
    if(is_late, NULL, message_id) AS message_id,
    count(*) FILTER (is_late) OVER flight AS late_records
FROM judged
WINDOW flight AS (PARTITION BY flight_number, sched_dep, origin, dest)
QUALIFY row_number() OVER (flight ORDER BY is_late, judged.message_id DESC, record_pos DESC) = 1
