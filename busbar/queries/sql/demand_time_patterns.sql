-- Mean demand by hour, weekday and month.
-- uses: gold_features
WITH slots AS (
    SELECT 'weekday' AS pattern, day_of_week AS slot, strftime(timestamp, '%a') AS label, demand_mwh FROM gold_features
    UNION ALL SELECT 'month', month_of_year, strftime(timestamp, '%b'), demand_mwh FROM gold_features
    UNION ALL SELECT 'hour', hour_of_day, NULL, demand_mwh FROM gold_features
)
SELECT
    pattern, slot, label,
    avg(demand_mwh) AS mean_demand_mwh,
    avg(avg(demand_mwh)) OVER (PARTITION BY pattern) AS pattern_mean_mwh
FROM slots
GROUP BY pattern, slot, label
