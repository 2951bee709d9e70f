SELECT record_id, flight_number, reg AS tail_number, operating_as, painted_as,
    try_cast(datetime_takeoff AS TIMESTAMPTZ) AS actual_dep, try_cast(datetime_landed AS TIMESTAMPTZ) AS actual_arr,
    orig_iata AS origin, orig_icao, dest_iata AS dest, dest_icao,
    try_cast(first_seen AS TIMESTAMPTZ) AS first_seen, try_cast(last_seen AS TIMESTAMPTZ) AS last_seen, flight_ended
FROM tracked_flights
WHERE orig_iata IS NOT NULL AND dest_iata <> '' AND upper(dest_iata) IN (SELECT iata_code FROM airports)
QUALIFY row_number() OVER (PARTITION BY flight_number, actual_dep, actual_arr, origin, dest ORDER BY record_id) = 1
