-- uses: timetable_records; fetched_flights = last_flights(timetable_records); fetched_clean = cleaned(fetched_flights)
-- uses: forecast_records; fetched_readings = last_readings(forecast_records)
-- uses: fetched_series = filled(fetched_readings); fetched_features = featured(fetched_series)
-- uses: fetched_matches = matched(fetched_clean, fetched_features); fetched_outcomes = rule_scored(fetched_matches)
WITH fresh AS (
    SELECT DISTINCT unique_key, stage, prediction FROM fetched_outcomes
    WHERE error_reason IS NULL AND EXISTS (FROM fetched_readings)
)
SELECT *, TIMESTAMPTZ '2026-01-01 06:00:00+00' AS predicted_at, true AS refreshed FROM fresh
UNION ALL
SELECT unique_key, stage, prediction, predicted_at, false
FROM past_predictions ANTI JOIN fresh USING (unique_key, stage, prediction)
