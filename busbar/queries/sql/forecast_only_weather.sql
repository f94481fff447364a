-- Each run's weather per region from the forecast endpoint alone.
-- uses: parse_weather_payloads
SELECT
    run_at, timestamp, region, endpoint,
    temperature_2m, apparent_temperature, shortwave_radiation, wind_speed_10m, wind_direction_10m,
    cloud_cover, precipitation, relative_humidity_2m
FROM parse_weather_payloads JOIN (SELECT payload_id, days_back FROM weather_payloads) USING (payload_id)
WHERE endpoint = 'forecast' AND timestamp::DATE BETWEEN run_at::DATE - days_back AND run_at::DATE + 2
QUALIFY row_number() OVER (PARTITION BY run_at, region, timestamp ORDER BY endpoint, payload_id, position) = 1
