-- The keys that a bronze table holds more than once.
-- uses: bronze_keys
SELECT table_name, timestamp, series, fuel_type, count(*) AS row_count
FROM bronze_keys
GROUP BY ALL
HAVING count(*) > 1
