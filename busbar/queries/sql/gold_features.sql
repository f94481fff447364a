-- The 55-column feature table.
-- uses: joined_observations, lag_features, rolling_features, calendar_region_features, interaction_features
SELECT
    timestamp, region, demand_mwh, demand_log, demand_lag_1h, demand_lag_24h, demand_lag_168h,
    renewable_lag_24h, renewable_lag_168h, demand_roll_mean_6h, demand_roll_mean_24h, demand_roll_mean_168h,
    demand_roll_std_6h, demand_roll_std_24h, demand_roll_max_24h, temp_roll_mean_24h, temp_roll_mean_168h,
    hour_of_day, day_of_week, month_of_year, is_weekend, is_peak_hour, hour_sin, hour_cos, month_sin,
    month_cos, temperature_2m, apparent_temperature, shortwave_radiation, wind_speed_10m, wind_direction_10m,
    cloud_cover, precipitation, relative_humidity_2m, wind_category, is_sunny, temp_x_hour, heating_degrees,
    cooling_degrees, demand_vs_roll_mean, wind_power_potential, effective_solar, total_gen_mwh,
    renewable_gen_mwh, renewable_pct, solar_gen_mwh, wind_gen_mwh, gas_gen_mwh, coal_gen_mwh, region_CAL,
    region_TEX, region_NY, region_NE, region_MIDW, region_NW
FROM joined_observations
JOIN lag_features USING (timestamp, region, demand_mwh)
JOIN rolling_features USING (timestamp, region)
JOIN calendar_region_features USING (timestamp, region)
JOIN interaction_features USING (timestamp, region)
QUALIFY row_number() OVER (PARTITION BY region ORDER BY timestamp) > 168
