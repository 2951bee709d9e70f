-- uses: historical_flight_ingest
WITH winners AS (
    SELECT * FROM historical_flight_ingest
    WHERE flight_number IS NOT NULL AND airline_name IS NOT NULL AND airline_icao IS NOT NULL
        AND airline_iata IS NOT NULL AND sched_dep IS NOT NULL AND origin IN (SELECT iata_code FROM airports)
    QUALIFY row_number() OVER (
        PARTITION BY flight_number, sched_dep, origin, dest ORDER BY response_id DESC, record_pos DESC) = 1
), compared AS (
    SELECT flight_number, sched_dep, origin, dest, response_id, flight_id, list_sort(list_distinct([
        if(w.actual_arr IS DISTINCT FROM f.actual_arr, 'actual_arr', NULL),
        if(w.actual_dep IS DISTINCT FROM f.actual_dep, 'actual_dep', NULL),
        if(w.airline_iata IS DISTINCT FROM f.airline_iata, 'airline_iata', NULL),
        if(w.airline_icao IS DISTINCT FROM f.airline_icao, 'airline_icao', NULL),
        if(w.airline_name IS DISTINCT FROM f.airline_name, 'airline_name', NULL),
        if(w.delay_min IS DISTINCT FROM f.delay_min, 'delay_min', NULL),
        if(w.flight_status IS DISTINCT FROM f.flight_status, 'flight_status', NULL),
        if(w.sched_arr IS DISTINCT FROM f.sched_arr, 'sched_arr', NULL)])) AS differing
    FROM winners w LEFT JOIN flights f USING (flight_number, sched_dep, origin, dest)
)
SELECT * EXCLUDE (differing),
    CASE WHEN flight_id IS NULL THEN 'inserted' WHEN differing = [] THEN 'unchanged' ELSE 'updated' END AS merge_action,
    if(flight_id IS NULL, [], differing) AS changed_columns
FROM compared
