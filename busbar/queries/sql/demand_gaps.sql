-- Neighbouring clean readings more than an hour apart.
-- uses: silver_demand
SELECT *, epoch_us(gap_end - gap_start) / 3600e6 AS gap_hours
FROM (
    SELECT region, lag(timestamp) OVER (PARTITION BY region ORDER BY timestamp) AS gap_start, timestamp AS gap_end
    FROM silver_demand
)
WHERE gap_end > gap_start + INTERVAL 1 HOUR
