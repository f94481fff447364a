-- Every gold row's position in time, split and fold.
-- uses: gold_features
WITH ordered AS (
    SELECT
        timestamp, region,
        row_number() OVER (ORDER BY timestamp, region) AS position,
        if(position > count(*) OVER () - (count(*) OVER () + 4) // 5, 'test', 'train') AS split
    FROM gold_features
)
SELECT *, if(split = 'train', ntile(3) OVER (PARTITION BY split ORDER BY position), NULL)::INT AS fold
FROM ordered
