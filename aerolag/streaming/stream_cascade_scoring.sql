-- uses: flight_message_decode; sent_flights = cleaned(flight_message_decode); weather_features
-- uses: sent_matches = matched(sent_flights, weather_features); sent_outcomes = rule_scored(sent_matches)
SELECT message_id, record_pos, unique_key, origin_observed_at, stage, prediction
FROM sent_outcomes
WHERE topic = 'flights' AND error_reason IS NULL
