-- Coverage and key means of the gold table per region.
-- uses: gold_features
SELECT
    region, count(*) AS total_rows, min(timestamp) AS earliest, max(timestamp) AS latest,
    round(avg(demand_mwh)) AS avg_demand_mwh,
    round((avg(temperature_2m))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_temp_c,
    round((avg(renewable_pct))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_renewable_pct,
    round((avg(demand_vs_roll_mean))::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS avg_anomaly_ratio
FROM gold_features
GROUP BY ALL
