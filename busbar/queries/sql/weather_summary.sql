-- Mean weather and sunny readings per region.
-- uses: silver_weather
SELECT
    region, count(*) AS row_count,
    round((avg(temperature_2m))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_temp_c,
    round((avg(wind_speed_10m))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_wind_ms,
    round(avg(shortwave_radiation)) AS avg_radiation,
    sum(is_sunny)::BIGINT AS sunny_hours
FROM silver_weather
GROUP BY ALL
