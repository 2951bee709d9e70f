-- uses: flight_message_decode; domestic_airports
WITH judged AS (
    SELECT topic, published_at::DATE AS published_on,
        coalesce(airline_name, '') NOT IN ('PRIVATE OWNER', 'ANAP JETS') AS scheduled,
        scheduled AND origin IN (FROM domestic_airports) AND dest IN (FROM domestic_airports) AS domestic,
        origin <> dest AS moving, sched_dep IS NOT NULL AS timed
    FROM flight_message_decode
)
SELECT topic, published_on, count(*) AS record_count,
    count(*) FILTER (scheduled) AS after_airline_filter,
    count(*) FILTER (domestic) AS after_domestic_filter,
    count(*) FILTER (domestic AND moving) AS after_same_airport_filter,
    count(*) FILTER (domestic AND moving AND timed) AS after_departure_filter
FROM judged GROUP BY ALL
