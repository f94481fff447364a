-- One weather row per region and time, before filling and range checks.
WITH finite AS (
    SELECT
        timestamp, region,
        CASE WHEN isfinite(temperature_2m) THEN temperature_2m END AS temperature_2m,
        CASE WHEN isfinite(apparent_temperature) THEN apparent_temperature END AS apparent_temperature,
        CASE WHEN isfinite(shortwave_radiation) THEN shortwave_radiation END AS shortwave_radiation,
        CASE WHEN isfinite(wind_speed_10m) THEN wind_speed_10m END AS wind_speed_10m,
        CASE WHEN isfinite(wind_direction_10m) THEN wind_direction_10m END AS wind_direction_10m,
        CASE WHEN isfinite(cloud_cover) THEN cloud_cover END AS cloud_cover,
        CASE WHEN isfinite(precipitation) THEN precipitation END AS precipitation,
        CASE WHEN isfinite(relative_humidity_2m) THEN relative_humidity_2m END AS relative_humidity_2m,
        ingested_at, source
    FROM bronze_weather
    WHERE timestamp IS NOT NULL AND region IS NOT NULL
)
SELECT *
FROM finite
QUALIFY row_number() OVER (
    PARTITION BY timestamp, region
    ORDER BY
        ingested_at, temperature_2m, apparent_temperature, shortwave_radiation, wind_speed_10m,
        wind_direction_10m, cloud_cover, precipitation, relative_humidity_2m, source
) = 1
