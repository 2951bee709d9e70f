-- uses: flight_weather_merge; train_flights
WITH texts AS (
    SELECT flight_id, coalesce(airline_name, '0') AS airline, coalesce(origin_rain_intensity, '0') AS origin_rain,
        coalesce(dest_rain_intensity, '0') AS dest_rain
    FROM flight_weather_merge
), vocabularies AS (
    SELECT list_sort(list(DISTINCT airline)) AS airlines, list_sort(list(DISTINCT origin_rain)) AS origin_rains,
        list_sort(list(DISTINCT dest_rain)) AS dest_rains
    FROM texts SEMI JOIN train_flights USING (flight_id)
)
SELECT flight_id,
    coalesce(list_position(airlines, airline), 0) - 1 AS airline_code,
    coalesce(list_position(origin_rains, origin_rain), 0) - 1 AS origin_rain_code,
    coalesce(list_position(dest_rains, dest_rain), 0) - 1 AS dest_rain_code
FROM texts, vocabularies
