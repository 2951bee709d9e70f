-- uses: weather_forward_fill; stored_features = featured(weather_forward_fill)
SELECT * FROM stored_features
