-- uses: last_saved_times
WITH chunks AS (
    SELECT *, DATE '2025-01-06' + unnest(range(0, 360, 14))::INT AS chunk_start FROM last_saved_times
)
SELECT iata_code, chunk_start, last_flight_at - INTERVAL 120 HOUR AS resume_at,
    if(chunk_start < resume_at, resume_at::DATE, chunk_start) AS fetch_from,
    least(chunk_start + 14, DATE '2025-12-28') AS fetch_to
FROM chunks
WHERE chunk_start <= DATE '2025-12-28' AND (resume_at IS NULL OR fetch_to > resume_at)
