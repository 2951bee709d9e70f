-- uses: weather_message_decode; live_readings = last_readings(weather_message_decode)
-- uses: live_series = filled(live_readings); live_features = featured(live_series)
SELECT * FROM live_features
