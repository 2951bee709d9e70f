-- uses: live_flight_weather_merge; live_outcomes = rule_scored(live_flight_weather_merge)
SELECT flight_number, sched_dep, origin, dest, unique_key, stage, prediction, error_reason FROM live_outcomes
