WITH ends AS (
    SELECT request_id, unnest(['origin', 'dest']) AS trip_end, unnest([origin_city, dest_city]) AS asked
    FROM schedule_requests
)
SELECT request_id, trip_end, airport_id, upper(iata_code) AS iata_code, airport_name, city, country_code
FROM ends JOIN airports ON lower(asked) = lower(city)
