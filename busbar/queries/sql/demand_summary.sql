-- Coverage, mean and peak of clean demand per region.
-- uses: silver_demand
SELECT
    region, count(*) AS total_rows, min(timestamp) AS earliest, max(timestamp) AS latest,
    round(avg(demand_mwh)) AS avg_demand_mwh, round(max(demand_mwh)) AS peak_demand_mwh
FROM silver_demand
GROUP BY ALL
