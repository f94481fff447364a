-- The newest model of each family beside the baseline.
-- uses: saved_model_performance
WITH contenders AS (
    SELECT model_type, model_uri, model_uri AS model
    FROM saved_models
    QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY created_at DESC, model_uri DESC) = 1
    UNION ALL
    SELECT 'baseline', NULL, 'baseline'
)
SELECT
    model_type, model_uri,
    round_even(round(errors.mae, 9), 2) AS mae,
    round_even(round(rmse, 9), 2) AS rmse,
    round_even(round(r2, 9), 2) AS r2,
    model_uri IS NOT NULL AND row_number() OVER (ORDER BY model_uri IS NULL, errors.mae, model_type) = 1 AS is_winner
FROM contenders JOIN saved_model_performance AS errors USING (model)
WHERE split = 'test'
