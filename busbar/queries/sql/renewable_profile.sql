-- Exact means by region and hour, worked out in whole hundredths.
-- uses: gold_values
WITH sums AS (
    SELECT
        region, hour(timestamp)::INT AS hour_of_day, feature,
        if(feature LIKE '%_gen_mwh', 100, 10) AS step,
        sum(round(value * 100)::BIGINT) AS total,
        count(value) AS n
    FROM gold_values
    WHERE feature IN ('renewable_pct', 'solar_gen_mwh', 'wind_gen_mwh', 'effective_solar')
    GROUP BY ALL
), means AS (
    SELECT *, sign(total) * ((2 * abs(total) + n * step) // nullif(2 * n * step, 0)) * step / 100 AS mean FROM sums
)
SELECT
    region, hour_of_day,
    max(mean) FILTER (feature = 'renewable_pct') AS avg_renewable_pct,
    max(mean) FILTER (feature = 'solar_gen_mwh') AS avg_solar_mwh,
    max(mean) FILTER (feature = 'wind_gen_mwh') AS avg_wind_mwh,
    max(mean) FILTER (feature = 'effective_solar') AS avg_effective_solar
FROM means
GROUP BY ALL
