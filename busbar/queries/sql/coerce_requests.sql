-- The valid requests as typed rows.
-- uses: request_inputs
SELECT
    request_id,
    features[1] AS demand_lag_1h,
    features[2] AS demand_lag_24h,
    features[3] AS demand_lag_168h,
    features[4] AS renewable_lag_24h,
    features[5] AS demand_roll_mean_24h,
    features[6] AS demand_roll_std_24h,
    features[7] AS demand_roll_mean_168h,
    features[8] AS demand_roll_max_24h,
    features[9]::BIGINT AS hour_of_day,
    features[10]::BIGINT AS day_of_week,
    features[11]::BIGINT AS month_of_year,
    features[12]::BIGINT AS is_weekend,
    features[13]::BIGINT AS is_peak_hour,
    features[14] AS hour_sin,
    features[15] AS hour_cos,
    features[16] AS month_sin,
    features[17] AS month_cos,
    features[18] AS temperature_2m,
    features[19] AS heating_degrees,
    features[20] AS cooling_degrees,
    features[21] AS temp_x_hour,
    features[22] AS wind_speed_10m,
    features[23] AS shortwave_radiation,
    features[24] AS cloud_cover,
    features[25] AS precipitation,
    features[26] AS relative_humidity_2m,
    features[27] AS renewable_pct,
    features[28] AS demand_vs_roll_mean,
    features[29] AS wind_power_potential,
    features[30] AS effective_solar
FROM request_inputs
