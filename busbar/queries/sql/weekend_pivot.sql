-- Weekday and weekend means side by side per region.
-- uses: gold_features
SELECT
    region,
    avg(demand_mwh) FILTER (is_weekend = 0) AS weekday_demand_mwh,
    avg(demand_mwh) FILTER (is_weekend = 1) AS weekend_demand_mwh,
    avg(renewable_pct) FILTER (is_weekend = 0) AS weekday_renewable_pct,
    avg(renewable_pct) FILTER (is_weekend = 1) AS weekend_renewable_pct
FROM gold_features
GROUP BY ALL
