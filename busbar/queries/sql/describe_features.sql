-- Count, mean, spread, extremes and quartiles of the key gold columns.
-- uses: gold_values
SELECT
    feature, count(value) AS value_count,
    round_even(avg(value), 2) AS mean,
    round_even(stddev_samp(value), 2) AS stddev,
    round_even(min(value), 2) AS min_value,
    round_even(quantile_cont(value, 0.25), 2) AS p25,
    round_even(quantile_cont(value, 0.5), 2) AS p50,
    round_even(quantile_cont(value, 0.75), 2) AS p75,
    round_even(max(value), 2) AS max_value
FROM unnest(['demand_mwh', 'demand_lag_24h', 'temperature_2m', 'renewable_pct', 'demand_vs_roll_mean']) AS keys(feature)
LEFT JOIN gold_values USING (feature)
GROUP BY ALL
