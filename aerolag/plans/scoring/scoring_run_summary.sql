-- uses: live_flight_weather_merge; live_outcomes = rule_scored(live_flight_weather_merge)
SELECT sched_dep::DATE AS dep_date, count(*) AS flight_count, count(stage) AS success_count,
    count(error_reason) AS error_count,
    count(*) FILTER (stage = 1 AND prediction = 0) AS on_time_count,
    count(*) FILTER (stage = 2 AND prediction = 0) AS short_delay_count,
    count(*) FILTER (stage = 2 AND prediction = 1) AS severe_delay_count,
    count(stage) FILTER (origin_observed_at IS NULL) AS no_origin_weather,
    count(stage) FILTER (dest_observed_at IS NULL) AS no_dest_weather
FROM live_outcomes GROUP BY ALL
