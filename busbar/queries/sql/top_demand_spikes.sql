-- The 20 readings that stand highest above their trailing mean.
-- uses: gold_features
SELECT (row_number() OVER (ORDER BY anomaly_ratio DESC, region, timestamp))::INT AS spike_rank, *
FROM (
    SELECT
        region, timestamp, round(demand_mwh) AS demand_mwh, round(demand_roll_mean_24h) AS roll_mean_24h,
        round(demand_vs_roll_mean::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS anomaly_ratio
    FROM gold_features
    WHERE demand_vs_roll_mean > 1.3
)
QUALIFY spike_rank <= 20
