-- uses: flight_cleaning; delay_smoothing_fit; target_encoding_fit
SELECT flight_id,
    coalesce(adjusted_delay_min, (SELECT max(global_mean) FROM delay_smoothing_fit)) AS adjusted_delay_min,
    coalesce(by_route.encoded_value, overall.encoded_value) AS route_adj_delay_mean,
    coalesce(by_airline.encoded_value, overall.encoded_value) AS airline_adj_delay_mean,
    coalesce(by_route_airline.encoded_value, overall.encoded_value) AS route_airline_adj_delay_mean,
    coalesce(by_month.encoded_value, overall.encoded_value) AS sched_dep_month_enc,
    coalesce(by_dow.encoded_value, overall.encoded_value) AS sched_dep_dow_enc,
    coalesce(by_time_block.encoded_value, overall.encoded_value) AS sched_dep_time_block_enc
FROM flight_cleaning
LEFT JOIN delay_smoothing_fit USING (airline_name, route)
LEFT JOIN target_encoding_fit by_route
    ON by_route.dimension = 'route' AND by_route.category = route
LEFT JOIN target_encoding_fit by_airline
    ON by_airline.dimension = 'airline' AND by_airline.category = airline_name
LEFT JOIN target_encoding_fit by_route_airline
    ON by_route_airline.dimension = 'route_airline' AND by_route_airline.category = airline_name || '|' || route
LEFT JOIN target_encoding_fit by_month
    ON by_month.dimension = 'month' AND by_month.category = dep_month
LEFT JOIN target_encoding_fit by_dow
    ON by_dow.dimension = 'dow' AND by_dow.category = dep_dow
LEFT JOIN target_encoding_fit by_time_block
    ON by_time_block.dimension = 'time_block' AND by_time_block.category = time_block
LEFT JOIN target_encoding_fit overall ON overall.dimension = 'global'
