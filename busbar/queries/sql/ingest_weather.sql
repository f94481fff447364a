-- Bronze weather after the landed responses have been merged in.
-- uses: parse_weather_payloads, resolve_weather_locations
SELECT
    timestamp, region,
    if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
    if(isnan(apparent_temperature), NULL, apparent_temperature) AS apparent_temperature,
    if(isnan(shortwave_radiation), NULL, shortwave_radiation) AS shortwave_radiation,
    if(isnan(wind_speed_10m), NULL, wind_speed_10m) AS wind_speed_10m,
    if(isnan(wind_direction_10m), NULL, wind_direction_10m) AS wind_direction_10m,
    if(isnan(cloud_cover), NULL, cloud_cover) AS cloud_cover,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    if(isnan(relative_humidity_2m), NULL, relative_humidity_2m) AS relative_humidity_2m,
    ingested_at, source
FROM bronze_weather
UNION ALL
SELECT
    timestamp, region,
    temperature_2m, apparent_temperature, shortwave_radiation, wind_speed_10m, wind_direction_10m,
    cloud_cover, precipitation, relative_humidity_2m,
    run_at, 'OPEN_METEO'
FROM parse_weather_payloads ANTI JOIN bronze_weather USING (timestamp, region)
WHERE payload_id IN (SELECT payload_id FROM resolve_weather_locations WHERE error IS NULL)
QUALIFY row_number() OVER (PARTITION BY timestamp, region ORDER BY run_at, endpoint, payload_id, position) = 1
