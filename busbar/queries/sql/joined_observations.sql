-- Every clean demand reading with its fuel mix and weather.
-- uses: silver_demand, fuel_mix, silver_weather
SELECT
    timestamp, region, demand_mwh,
    total_gen_mwh, renewable_gen_mwh, renewable_pct, solar_gen_mwh, wind_gen_mwh, gas_gen_mwh, coal_gen_mwh,
    temperature_2m, apparent_temperature, shortwave_radiation, wind_speed_10m, wind_direction_10m,
    cloud_cover, precipitation, relative_humidity_2m, wind_category, is_sunny
FROM silver_demand
LEFT JOIN fuel_mix USING (timestamp, region)
LEFT JOIN silver_weather USING (timestamp, region)
