WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM $1
), at_origin AS (
    SELECT f.*, COLUMNS(w.* EXCLUDE (iata_code)) AS 'origin_\0'
    FROM numbered f LEFT JOIN $2 w
        ON w.iata_code = f.origin AND abs(epoch_us(w.observed_at) - epoch_us(f.sched_dep)) <= 7200e6
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY abs(epoch_us(w.observed_at) - epoch_us(f.sched_dep)), w.observed_at) = 1
)
SELECT f.* EXCLUDE (row_no), COLUMNS(w.* EXCLUDE (iata_code)) AS 'dest_\0'
FROM at_origin f LEFT JOIN $2 w
    ON w.iata_code = f.dest AND abs(epoch_us(w.observed_at) - epoch_us(f.sched_arr)) <= 7200e6
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY abs(epoch_us(w.observed_at) - epoch_us(f.sched_arr)), w.observed_at) = 1
