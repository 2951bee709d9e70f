SELECT f.*, lower(o.city) AS origin_city, lower(d.city) AS dest_city, sched_dep::DATE AS dep_date,
    strftime(sched_dep, '%H:%M') AS dep_time, o.airport_name AS origin_airport, d.airport_name AS dest_airport
FROM flights f JOIN airports o ON o.iata_code = origin JOIN airports d ON d.iata_code = dest
WHERE o.city IS NOT NULL AND d.city IS NOT NULL
