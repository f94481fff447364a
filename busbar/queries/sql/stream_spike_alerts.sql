-- The standing spike alerts once all readings have arrived.
-- uses: gold_features
SELECT timestamp, region, demand_mwh, demand_roll_mean_24h, demand_vs_roll_mean
FROM gold_features
WHERE demand_vs_roll_mean > 1.3
