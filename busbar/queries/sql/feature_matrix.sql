-- The ordered model features, target and split of every gold row.
-- uses: gold_features, chronological_split
SELECT
    timestamp, region, split, fold,
    [
        demand_lag_1h, demand_lag_24h, demand_lag_168h, renewable_lag_24h, demand_roll_mean_24h,
        demand_roll_std_24h, demand_roll_mean_168h, demand_roll_max_24h, hour_of_day, day_of_week,
        month_of_year, is_weekend, is_peak_hour, hour_sin, hour_cos, month_sin, month_cos, temperature_2m,
        heating_degrees, cooling_degrees, temp_x_hour, wind_speed_10m, shortwave_radiation, cloud_cover,
        precipitation, relative_humidity_2m, renewable_pct, demand_vs_roll_mean, wind_power_potential,
        effective_solar
    ]::DOUBLE[] AS features,
    demand_mwh
FROM gold_features JOIN chronological_split USING (timestamp, region)
