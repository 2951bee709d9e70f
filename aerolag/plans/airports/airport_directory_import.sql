WITH entries AS (
    SELECT entry_id, name_airport AS airport_name, upper(code_icao_airport) AS icao_code,
        upper(code_iata_airport) AS iata_code, upper(code_iso2_country) AS country_code,
        latitude_airport AS latitude_deg, longitude_airport AS longitude_deg
    FROM airport_directory
), judged AS (
    SELECT *, CASE
        WHEN icao_code IN (SELECT icao_code FROM airports) OR iata_code IN (SELECT iata_code FROM airports)
            THEN 'existing'
        WHEN '' IN (coalesce(airport_name, ''), coalesce(icao_code, ''), coalesce(iata_code, ''))
            OR coalesce(country_code, '') = '' OR latitude_deg IS NULL OR longitude_deg IS NULL THEN 'incomplete'
        WHEN abs(latitude_deg) > 90 OR abs(longitude_deg) > 180 OR length(airport_name) > 255
            OR length(icao_code) > 4 OR length(iata_code) > 3 OR length(country_code) > 2 THEN 'invalid'
        END AS refusal
    FROM entries
)
SELECT * EXCLUDE (refusal), coalesce(refusal, if(
    entry_id > min(entry_id) OVER (PARTITION BY refusal, icao_code)
        OR entry_id > min(entry_id) OVER (PARTITION BY refusal, iata_code), 'duplicate', 'inserted')) AS outcome
FROM judged
