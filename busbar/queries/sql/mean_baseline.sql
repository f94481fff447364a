-- The test errors of always predicting the mean training demand.
-- uses: feature_matrix
WITH training AS (
    SELECT count(*) AS row_count, avg(demand_mwh) AS mean FROM feature_matrix WHERE split = 'train'
)
SELECT
    (SELECT row_count FROM training) AS train_rows, count(*) AS test_rows, (SELECT mean FROM training) AS train_mean,
    avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse, 1 - avg(error ** 2) / nullif(var_pop(demand_mwh), 0) AS r2
FROM (SELECT demand_mwh, demand_mwh - (SELECT mean FROM training) AS error FROM feature_matrix WHERE split = 'test')
