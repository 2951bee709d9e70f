SELECT lower(unique_key) AS key_lower, count(*) OVER (PARTITION BY lower(unique_key)) AS version_count,
    predicted_at, stage, prediction,
    CASE WHEN stage <> 2 THEN 'Expect the flight to depart ON TIME!'
        WHEN prediction = 0 THEN 'Flight departure will be *DELAYED* by less than 30 minutes'
        ELSE 'Expect atleast 30 minutes *DELAY* in flight departure' END AS message
FROM past_predictions
QUALIFY row_number() OVER (PARTITION BY lower(unique_key) ORDER BY predicted_at DESC, stage DESC, prediction DESC) = 1
