-- uses: last_saved_times
SELECT airport_id, icao_code, DATE '2025-01-01' AS chunk_start, last_weather_at - INTERVAL 24 HOUR AS resume_at,
    if(chunk_start < resume_at, resume_at::DATE, chunk_start) AS fetch_from, DATE '2026-01-01' AS fetch_to
FROM airports JOIN last_saved_times USING (icao_code)
WHERE resume_at IS NULL OR fetch_to > resume_at
