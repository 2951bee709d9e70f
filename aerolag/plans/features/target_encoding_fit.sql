-- uses: train_flights; delay_smoothing_fit
WITH memberships AS (
    SELECT unnest(['route', 'airline', 'route_airline', 'month', 'dow', 'time_block', 'global']) AS dimension,
        unnest([route, airline_name, airline_name || '|' || route, dep_month, dep_dow, time_block, 'all']) AS category,
        adjusted_delay_min
    FROM train_flights JOIN delay_smoothing_fit USING (airline_name, route)
)
SELECT dimension, category, count(*) AS flight_count, avg(adjusted_delay_min) AS encoded_value
FROM memberships WHERE category IS NOT NULL GROUP BY ALL
