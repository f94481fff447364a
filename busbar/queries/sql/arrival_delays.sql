-- Quantiles of the hours from a reading's time to the first load of its key, per bronze table.
WITH loads AS (
    SELECT 'bronze_generation' AS table_name, timestamp, region AS series, fuel_type, ingested_at FROM bronze_generation
    UNION ALL SELECT 'bronze_demand', timestamp, region, '', ingested_at FROM bronze_demand
    UNION ALL SELECT 'bronze_weather', timestamp, region, '', ingested_at FROM bronze_weather
    UNION ALL SELECT 'bronze_load', timestamp, country, '', ingested_at FROM bronze_load
), delays AS (
    SELECT table_name, epoch_us(min(ingested_at) - timestamp) / 3600e6 AS hours
    FROM loads
    WHERE timestamp IS NOT NULL AND series IS NOT NULL AND fuel_type IS NOT NULL
    GROUP BY table_name, timestamp, series, fuel_type
)
SELECT
    table_name, count(*) AS key_count, count(*) FILTER (hours > 48) AS late_keys,
    median(hours) AS median_hours, quantile_cont(hours, 0.99) AS p99_hours, max(hours) AS max_hours
FROM delays
GROUP BY ALL
