-- Null counts of the gold columns that the models depend on most.
-- uses: gold_column_profile
SELECT column_name, total_rows, null_count
FROM gold_column_profile
WHERE column_name IN (
    'demand_lag_1h', 'demand_lag_24h', 'demand_lag_168h', 'demand_roll_mean_24h', 'temperature_2m',
    'renewable_pct', 'demand_vs_roll_mean'
)
