-- uses: latest_prediction_per_key
WITH found AS (
    SELECT *, concat_ws('_', airline_iata, strftime(sched_dep, '%Y-%m-%dT%H:%M:%SZ'), origin, dest) AS unique_key
    FROM $2
    WHERE airline_name = asked_airline AND dep_time = asked_time AND sched_dep = date_trunc('minute', sched_dep)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY flight_id) = 1
)
SELECT request_id,
    CASE WHEN flight_id IS NULL THEN 'no_flight' WHEN stage IS NULL THEN 'no_prediction' ELSE 'ok' END AS outcome,
    flight_id, flight_number, sched_dep, origin_airport, dest_airport, unique_key, stage, prediction, message
FROM $1 LEFT JOIN found USING (request_id) LEFT JOIN latest_prediction_per_key ON key_lower = lower(unique_key)
