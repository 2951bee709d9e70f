-- uses: prediction_message_decode
WITH changes AS (
    SELECT unique_key, stage, prediction, predicted_at, message_id AS last_message_id
    FROM prediction_message_decode
    WHERE unique_key IS NOT NULL AND stage IS NOT NULL AND prediction IS NOT NULL AND predicted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, stage, prediction ORDER BY message_id DESC, record_pos DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT unique_key, stage, prediction, predicted_at, NULL
FROM past_predictions ANTI JOIN changes USING (unique_key, stage, prediction)
