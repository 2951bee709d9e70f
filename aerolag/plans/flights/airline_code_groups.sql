WITH RECURSIVE pairs AS (
    SELECT airline_iata, airline_icao, count(*) AS flight_count
    FROM flights WHERE airline_icao <> '' AND airline_iata <> '' GROUP BY ALL
), reachable(airline_iata, other) AS (
    SELECT airline_iata, airline_iata FROM pairs
    UNION
    SELECT r.airline_iata, b.airline_iata
    FROM reachable r JOIN pairs a ON a.airline_iata = r.other JOIN pairs b ON b.airline_icao = a.airline_icao
), roots AS (
    SELECT airline_iata, min(other) AS group_iata FROM reachable GROUP BY ALL
)
SELECT *,
    count(DISTINCT airline_iata) OVER (PARTITION BY group_iata) AS iata_count,
    count(DISTINCT airline_icao) OVER (PARTITION BY group_iata) AS icao_count
FROM pairs JOIN roots USING (airline_iata)
