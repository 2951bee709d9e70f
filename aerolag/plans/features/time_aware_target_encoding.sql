-- uses: clean_flights = cleaned(flights)
SELECT flight_id,
    count(delay_min) OVER by_airline AS airline_past_count, avg(delay_min) OVER by_airline AS airline_past_mean,
    count(delay_min) OVER by_route AS route_past_count, avg(delay_min) OVER by_route AS route_past_mean,
    count(delay_min) OVER by_pair AS pair_past_count, avg(delay_min) OVER by_pair AS pair_past_mean
FROM (SELECT *, epoch_us(sched_dep) AS moment FROM clean_flights)
WINDOW by_airline AS (PARTITION BY airline_name ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_route AS (PARTITION BY route ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_pair AS (PARTITION BY airline_name, route ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
