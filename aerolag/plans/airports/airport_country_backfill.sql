WITH first_entries AS (
    SELECT lower(code_iata_airport) AS code, upper(nullif(code_iso2_country, '')) AS found
    FROM airport_directory
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_id) = 1
)
SELECT airport_id, iata_code, a.country_code AS old_country_code, coalesce(found, a.country_code) AS country_code,
    CASE WHEN found IS NULL THEN 'not_found' WHEN found = a.country_code THEN 'unchanged' ELSE 'updated' END AS outcome
FROM airports a LEFT JOIN first_entries ON code = lower(iata_code)
