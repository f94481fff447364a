-- Errors of every saved model and the baseline in both splits.
-- uses: gold_predictions, feature_matrix, mean_baseline
WITH residuals AS (
    SELECT model_uri AS model, split, demand_mwh, demand_mwh - predicted_demand_mwh AS residual FROM gold_predictions
    UNION ALL
    SELECT 'baseline', split, demand_mwh, demand_mwh - (SELECT train_mean FROM mean_baseline) FROM feature_matrix
), errors AS (
    SELECT
        model, split, count(*) AS row_count, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
        if(min(demand_mwh) < max(demand_mwh), 1 - avg(residual ** 2) / var_pop(demand_mwh), NULL) AS r2
    FROM residuals
    GROUP BY ALL
)
SELECT errors.*, 100 * (1 - errors.mae / nullif(baseline.mae, 0)) AS improvement_pct
FROM errors JOIN errors AS baseline ON baseline.split = errors.split AND baseline.model = 'baseline'
