-- Each series inside the 30-day window as of 2024-03-01 09:40.
-- uses: bronze_keys
SELECT table_name, series, count(*) AS row_count, min(timestamp) AS earliest, max(timestamp) AS latest
FROM bronze_keys
WHERE CASE table_name
    WHEN 'bronze_weather' THEN timestamp::DATE BETWEEN DATE '2024-01-31' AND DATE '2024-03-03'
    ELSE timestamp BETWEEN TIMESTAMP '2024-01-31 09:00:00' AND TIMESTAMP '2024-03-01 09:00:00'
END
GROUP BY ALL
