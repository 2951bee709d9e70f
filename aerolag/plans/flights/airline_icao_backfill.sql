WITH chosen AS (
    SELECT airline_icao, min(airline_iata) AS airline_iata
    FROM flights WHERE airline_icao <> '' AND airline_iata <> '' GROUP BY airline_icao
), repairs AS (
    SELECT airline_iata, min(airline_icao) AS airline_icao FROM chosen GROUP BY airline_iata
)
SELECT flight_id, airline_iata, f.airline_icao AS old_airline_icao, r.airline_icao
FROM flights f JOIN repairs r USING (airline_iata)
WHERE f.airline_icao <> r.airline_icao
