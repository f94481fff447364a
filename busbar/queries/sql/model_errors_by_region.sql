-- The newest model's test errors per region.
-- uses: score_gold_features
SELECT
    region, count(*) AS row_count, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
    if(min(demand_mwh) < max(demand_mwh), 1 - avg(residual ** 2) / var_pop(demand_mwh), NULL) AS r2
FROM score_gold_features
WHERE split = 'test'
GROUP BY ALL
