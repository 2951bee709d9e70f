-- uses: domestic_airports
SELECT *,
    dayname(sched_dep) AS dep_dow,
    monthname(sched_dep) AS dep_month,
    hour(sched_dep)::INT AS dep_hour,
    CASE WHEN dep_hour >= 18 THEN 'Evening' WHEN dep_hour >= 12 THEN 'Afternoon'
        WHEN dep_hour >= 6 THEN 'Morning' WHEN dep_hour >= 1 THEN 'Night' END AS time_block,
    origin || '-' || dest AS route,
    airline_iata || '_' || strftime(sched_dep, '%Y-%m-%dT%H:%M:%SZ') || '_' || origin || '_' || dest AS unique_key
FROM $1
WHERE coalesce(airline_name, '') NOT IN ('PRIVATE OWNER', 'ANAP JETS')
    AND origin IN (FROM domestic_airports) AND dest IN (FROM domestic_airports)
    AND origin <> dest AND sched_dep IS NOT NULL
