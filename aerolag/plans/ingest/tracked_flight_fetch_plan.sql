-- uses: last_saved_times
WITH chunks AS (
    SELECT *, DATE '2025-10-22' + unnest(range(0, 71, 14))::INT AS chunk_start FROM last_saved_times
)
SELECT iata_code, chunk_start, last_tracked_at AS resume_at,
    greatest(chunk_start::TIMESTAMPTZ, resume_at) AS fetch_from,
    least(chunk_start + 14, DATE '2025-12-28')::TIMESTAMPTZ AS fetch_to
FROM chunks
WHERE chunk_start <= DATE '2025-12-28' AND (resume_at IS NULL OR fetch_to > resume_at)
