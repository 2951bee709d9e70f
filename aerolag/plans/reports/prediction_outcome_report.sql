-- uses: labelled_flight_split; flight_cleaning; latest_prediction_per_key
WITH judged AS (
    SELECT date_trunc('month', sched_dep)::DATE AS month_start, is_delayed, is_severe, stage, prediction
    FROM labelled_flight_split JOIN flight_cleaning USING (flight_id, sched_dep)
    JOIN latest_prediction_per_key ON key_lower = lower(unique_key)
), verdicts AS (
    SELECT 'delay' AS task, month_start, is_delayed = 1 AS truth, stage = 2 AS alarm FROM judged
    UNION ALL
    SELECT 'severity', month_start, is_severe = 1, prediction <> 0 FROM judged WHERE stage = 2
)
SELECT task, month_start,
    count(*) FILTER (truth AND alarm) AS true_pos, count(*) FILTER (NOT truth AND alarm) AS false_pos,
    count(*) FILTER (truth AND NOT alarm) AS false_neg, count(*) FILTER (NOT truth AND NOT alarm) AS true_neg,
    avg(alarm::INT) FILTER (truth) AS recall, avg(truth::INT) FILTER (alarm) AS precision_rate
FROM verdicts GROUP BY ALL
