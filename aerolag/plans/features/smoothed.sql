WITH means AS (
    SELECT airline_name, route, count(*) AS flight_count, avg(delay_min) AS mean_delay,
        (SELECT avg(delay_min) FROM $1) AS global_mean
    FROM $1 WHERE delay_min IS NOT NULL GROUP BY airline_name, route
)
SELECT *, (flight_count * mean_delay + 19 * global_mean) / (flight_count + 19) AS adjusted_delay_min FROM means
