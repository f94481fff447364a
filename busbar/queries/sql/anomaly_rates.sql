-- How often demand spikes, per region and overall.
-- uses: gold_features
WITH rates AS (
    SELECT
        region, count(*) AS row_count,
        count(*) FILTER (demand_vs_roll_mean > 1.3) AS anomaly_count,
        anomaly_count / row_count AS anomaly_rate,
        round_even(100 * anomaly_rate, 2) AS anomaly_pct
    FROM gold_features
    GROUP BY region
)
SELECT
    *,
    avg(anomaly_pct) OVER () AS mean_region_pct,
    (sum(anomaly_count) OVER ())::BIGINT AS total_anomalies,
    100 * sum(anomaly_count) OVER () / sum(row_count) OVER () AS total_pct
FROM rates
