-- The Kolmogorov-Smirnov distance between training rows and requests per feature.
-- uses: feature_matrix, request_inputs, model_features
WITH cells AS (
    SELECT trained, generate_subscripts(features, 1) AS place, unnest(features) AS value
    FROM (
        SELECT 1 AS trained, features FROM feature_matrix WHERE split = 'train'
        UNION ALL
        SELECT 0, features FROM request_inputs
    )
), shares AS (
    SELECT
        place, trained,
        sum(trained) OVER so_far / nullif(sum(trained) OVER whole, 0)
            - sum(1 - trained) OVER so_far / nullif(sum(1 - trained) OVER whole, 0) AS gap
    FROM cells
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY place), so_far AS (PARTITION BY place ORDER BY value)
)
SELECT
    feature,
    count(*) FILTER (trained = 1) AS train_count,
    count(*) FILTER (trained = 0) AS request_count,
    max(abs(gap)) AS distance
FROM model_features LEFT JOIN shares USING (place)
GROUP BY ALL
