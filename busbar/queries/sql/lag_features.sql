-- The demand and renewable share of earlier rows.
-- uses: joined_observations
SELECT
    timestamp, region, demand_mwh,
    lag(demand_mwh, 1) OVER series AS demand_lag_1h,
    lag(demand_mwh, 24) OVER series AS demand_lag_24h,
    lag(demand_mwh, 168) OVER series AS demand_lag_168h,
    lag(renewable_pct, 24) OVER series AS renewable_lag_24h,
    lag(renewable_pct, 168) OVER series AS renewable_lag_168h
FROM joined_observations
WINDOW series AS (PARTITION BY region ORDER BY timestamp)
