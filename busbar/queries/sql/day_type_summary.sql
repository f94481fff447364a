-- Weekday and weekend means per region.
-- uses: gold_features
SELECT
    region, if(is_weekend = 1, 'Weekend', 'Weekday') AS day_type,
    round(avg(demand_mwh)) AS avg_demand_mwh,
    round((avg(renewable_pct))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_renewable_pct,
    count(*) AS row_count
FROM gold_features
GROUP BY ALL
