-- Heating, cooling, wind, solar and demand-ratio signals.
-- uses: joined_observations, rolling_features
SELECT
    timestamp, region,
    round((ln(1 + demand_mwh))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS demand_log,
    round((temperature_2m * hour(timestamp))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS temp_x_hour,
    round((if(temperature_2m < 18, 18 - temperature_2m, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS heating_degrees,
    round((if(temperature_2m > 18, temperature_2m - 18, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS cooling_degrees,
    coalesce(round((demand_mwh / nullif(demand_roll_mean_24h, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE, 1)
        AS demand_vs_roll_mean,
    round((pow(wind_speed_10m, 3))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS wind_power_potential,
    round(((100 - cloud_cover) / 100 * shortwave_radiation)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS effective_solar
FROM joined_observations JOIN rolling_features USING (timestamp, region)
