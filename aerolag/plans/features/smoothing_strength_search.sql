-- uses: delay_smoothing_fit; labelled_flight_split
WITH strengths AS (
    SELECT unnest([0, 1, 2, 5, 10, 19, 50, 100, 200]) AS strength,
        (SELECT max(global_mean) FROM delay_smoothing_fit) AS overall
), errors AS (
    SELECT strength, flight_id, flight_count, delay_min
        - coalesce((flight_count * mean_delay + strength * overall) / (flight_count + strength), overall) AS miss
    FROM strengths
    LEFT JOIN labelled_flight_split ON split_name = 'test'
    LEFT JOIN delay_smoothing_fit USING (airline_name, route)
)
SELECT strength, count(flight_id) AS test_rows, count(flight_id) - count(flight_count) AS unseen_rows,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY strength
