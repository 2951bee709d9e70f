-- uses: flight_cleaning
WITH per_flight AS (
    SELECT flight_id, origin, sched_dep, lower(f.unique_key) AS key_lower, min(predicted_at) AS first_predicted_at,
        count(DISTINCT stage || '/' || prediction) AS outcomes
    FROM flight_cleaning f LEFT JOIN past_predictions p ON lower(p.unique_key) = lower(f.unique_key)
    GROUP BY ALL
)
SELECT origin, sched_dep::DATE AS dep_date, count(*) AS flight_count,
    count(*) FILTER (outcomes > 0) AS predicted_count,
    count(*) FILTER (first_predicted_at < sched_dep) AS timely_count,
    count(*) FILTER (outcomes > 1) AS conflicting_count,
    count(*) FILTER (sharers > 1) AS shared_key_count
FROM (SELECT *, count(*) OVER (PARTITION BY key_lower) AS sharers FROM per_flight)
GROUP BY ALL
