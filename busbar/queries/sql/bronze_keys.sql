-- The key of every row of the four bronze tables.
SELECT 'bronze_generation' AS table_name, timestamp, region AS series, fuel_type FROM bronze_generation
UNION ALL SELECT 'bronze_demand', timestamp, region, NULL FROM bronze_demand
UNION ALL SELECT 'bronze_weather', timestamp, region, NULL FROM bronze_weather
UNION ALL SELECT 'bronze_load', timestamp, country, NULL FROM bronze_load
