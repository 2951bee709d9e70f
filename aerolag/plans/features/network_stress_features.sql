WITH counted AS (
    SELECT flight_id, origin, sched_dep, count(*) OVER (
        PARTITION BY origin ORDER BY epoch_us(sched_dep) RANGE BETWEEN 3600000000 PRECEDING AND 3600000000 FOLLOWING
    ) - 1 AS concurrent_departures
    FROM flights
)
SELECT *, concurrent_departures / nullif(avg(concurrent_departures) OVER (PARTITION BY origin), 0) AS origin_stress
FROM counted
