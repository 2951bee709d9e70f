-- uses: flight_cleaning; train_flights
WITH counts AS (
    SELECT c.route, count(t.flight_id) AS route_freq
    FROM flight_cleaning c LEFT JOIN train_flights t USING (flight_id) GROUP BY ALL
), compared AS (
    SELECT *, (SELECT quantile_cont(route_freq, 0.5) FROM counts WHERE route_freq > 0) AS median_freq FROM counts
)
SELECT *, if(route_freq > median_freq, 1, 0) AS is_busy_route FROM compared
