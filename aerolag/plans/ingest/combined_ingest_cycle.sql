-- uses: weather_ingest; daily_flight_ingest; historical_flight_ingest
WITH answers AS (
    SELECT airport_iata AS code, flight_list IS NULL AS failed, len(flight_list) AS fetched FROM flight_responses
    UNION ALL
    SELECT iata_code, day_list IS NULL, 0 FROM weather_responses
)
SELECT a.iata_code, ((row_number() OVER (ORDER BY airport_id) - 1) // 100)::INT AS batch_no,
    (SELECT count(*) FROM answers WHERE code = a.iata_code) AS answer_count,
    (SELECT count(*) FROM answers WHERE code = a.iata_code AND failed) AS failed_answers,
    (SELECT coalesce(sum(fetched), 0)::BIGINT FROM answers WHERE code = a.iata_code) AS fetched_flights,
    (SELECT count(*) FROM weather_ingest w WHERE w.iata_code = a.iata_code) AS weather_records,
    (SELECT count(*) FROM daily_flight_ingest JOIN flight_responses USING (response_id)
        WHERE airport_iata = a.iata_code) AS daily_records,
    (SELECT count(*) FROM historical_flight_ingest JOIN flight_responses USING (response_id)
        WHERE airport_iata = a.iata_code) AS history_records
FROM airports a
