SELECT * FROM weather_hours
QUALIFY row_number() OVER (PARTITION BY iata_code, observed_at ORDER BY weather_id DESC) = 1
