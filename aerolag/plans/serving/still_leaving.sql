-- uses: city_departures
SELECT request_id, r.airline_name AS asked_airline, r.dep_time AS asked_time, d.*
FROM $1 r JOIN city_departures d
    ON d.origin_city = lower(r.origin_city) AND d.dest_city = lower(r.dest_city)
    AND dep_date = asked_at::DATE AND sched_dep > asked_at
