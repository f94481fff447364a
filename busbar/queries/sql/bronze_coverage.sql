-- The row count and time span of each bronze table.
SELECT 'bronze_demand' AS table_name, count(*) AS total_rows, min(timestamp) AS earliest, max(timestamp) AS latest
FROM bronze_demand
UNION ALL SELECT 'bronze_generation', count(*), min(timestamp), max(timestamp) FROM bronze_generation
UNION ALL SELECT 'bronze_weather', count(*), min(timestamp), max(timestamp) FROM bronze_weather
UNION ALL SELECT 'bronze_load', count(*), min(timestamp), max(timestamp) FROM bronze_load
