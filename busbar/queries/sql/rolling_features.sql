-- Trailing statistics of demand and temperature.
-- uses: joined_observations
SELECT
    timestamp, region,
    round((avg(demand_mwh) OVER last_6)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS demand_roll_mean_6h,
    round((avg(demand_mwh) OVER last_24)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS demand_roll_mean_24h,
    round((avg(demand_mwh) OVER last_168)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS demand_roll_mean_168h,
    round((stddev_samp(demand_mwh) OVER last_6)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS demand_roll_std_6h,
    round((stddev_samp(demand_mwh) OVER last_24)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS demand_roll_std_24h,
    round((max(demand_mwh) OVER last_24)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS demand_roll_max_24h,
    round((avg(temperature_2m) OVER last_24)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS temp_roll_mean_24h,
    round((avg(temperature_2m) OVER last_168)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS temp_roll_mean_168h
FROM joined_observations
WINDOW
    last_6 AS (PARTITION BY region ORDER BY timestamp ROWS 5 PRECEDING),
    last_24 AS (PARTITION BY region ORDER BY timestamp ROWS 23 PRECEDING),
    last_168 AS (PARTITION BY region ORDER BY timestamp ROWS 167 PRECEDING)
