-- Mean and median demand per region.
-- uses: gold_features
SELECT
    region,
    round_even(avg(demand_mwh), 0) AS mean_demand_mwh,
    round_even(median(demand_mwh), 0) AS median_demand_mwh,
    count(*) AS row_count
FROM gold_features
GROUP BY ALL
