-- uses: flight_weather_merge; flight_weather_stress
WITH features AS (
    SELECT * EXCLUDE (flight_id, unique_key, airline_name, route, sched_arr, origin_observed_at, dest_observed_at)
    FROM flight_weather_merge JOIN flight_weather_stress USING (flight_id, route)
), missing AS (
    SELECT date_trunc('month', sched_dep)::DATE AS month_start, COLUMNS(* EXCLUDE (sched_dep)) IS NULL FROM features
)
SELECT month_start, feature_name, count(*) AS flight_count, count(*) FILTER (is_missing) AS missing_count,
    avg(is_missing::INT) AS missing_share
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (month_start)) INTO NAME feature_name VALUE is_missing)
GROUP BY ALL
