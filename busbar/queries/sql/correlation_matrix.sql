-- Pearson correlations between fifteen gold columns.
-- uses: gold_values
WITH names AS (
    SELECT unnest([
        'demand_mwh', 'demand_lag_1h', 'demand_lag_24h', 'demand_lag_168h', 'demand_roll_mean_24h',
        'demand_roll_std_24h', 'temperature_2m', 'wind_speed_10m', 'shortwave_radiation', 'renewable_pct',
        'demand_vs_roll_mean', 'heating_degrees', 'cooling_degrees', 'is_weekend', 'is_peak_hour'
    ]) AS feature
), cells AS (
    SELECT * FROM gold_values SEMI JOIN names USING (feature) WHERE value IS NOT NULL
), measured AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_count,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells AS a JOIN cells AS b USING (timestamp, region)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT feature AS feature_a, unnest((SELECT list(feature) FROM names)) AS feature_b FROM names)
LEFT JOIN measured USING (feature_a, feature_b)
