-- One complete, plausible weather reading per region and time.
-- uses: distinct_weather, weather_medians
WITH filled AS (
    SELECT
        timestamp, region,
        coalesce(temperature_2m, (SELECT temperature_2m FROM weather_medians)) AS temperature_2m,
        coalesce(apparent_temperature, (SELECT apparent_temperature FROM weather_medians)) AS apparent_temperature,
        coalesce(shortwave_radiation, (SELECT shortwave_radiation FROM weather_medians)) AS shortwave_radiation,
        coalesce(wind_speed_10m, (SELECT wind_speed_10m FROM weather_medians)) AS wind_speed_10m,
        coalesce(wind_direction_10m, (SELECT wind_direction_10m FROM weather_medians)) AS wind_direction_10m,
        coalesce(cloud_cover, (SELECT cloud_cover FROM weather_medians)) AS cloud_cover,
        coalesce(precipitation, (SELECT precipitation FROM weather_medians)) AS precipitation,
        coalesce(relative_humidity_2m, (SELECT relative_humidity_2m FROM weather_medians)) AS relative_humidity_2m,
        ingested_at, source
    FROM distinct_weather
)
SELECT
    *,
    CASE
        WHEN wind_speed_10m < 5 THEN 'calm'
        WHEN wind_speed_10m < 15 THEN 'light'
        WHEN wind_speed_10m < 30 THEN 'moderate'
        ELSE 'strong'
    END AS wind_category,
    (shortwave_radiation > 200)::INT AS is_sunny,
    hour(timestamp)::INT AS hour_of_day,
    (dayofweek(timestamp) + 1)::INT AS day_of_week,
    month(timestamp)::INT AS month_of_year
FROM filled
WHERE temperature_2m BETWEEN -50 AND 60 AND relative_humidity_2m BETWEEN 0 AND 100
    AND shortwave_radiation >= 0 AND wind_speed_10m >= 0
