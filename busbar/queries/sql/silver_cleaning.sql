-- Row and null counts of every column before and after cleaning.
-- uses: silver_demand, silver_generation, silver_weather
SELECT 'bronze_demand' AS table_name, column_name, total_rows, total_rows - filled AS null_count
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM bronze_demand)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
UNION ALL
SELECT 'bronze_generation' AS table_name, column_name, total_rows, total_rows - filled AS null_count
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM bronze_generation)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
UNION ALL
SELECT 'bronze_weather' AS table_name, column_name, total_rows, total_rows - filled AS null_count
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM bronze_weather)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
UNION ALL
SELECT 'silver_demand' AS table_name, column_name, total_rows, total_rows - filled AS null_count
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM silver_demand)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
UNION ALL
SELECT 'silver_generation' AS table_name, column_name, total_rows, total_rows - filled AS null_count
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM silver_generation)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
UNION ALL
SELECT 'silver_weather' AS table_name, column_name, total_rows, total_rows - filled AS null_count
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM silver_weather)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
