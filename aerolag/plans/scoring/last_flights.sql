SELECT * FROM $1
WHERE topic = 'flights'
    AND flight_number IS NOT NULL AND sched_dep IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_number, sched_dep, origin, dest ORDER BY message_id DESC, record_pos DESC) = 1
