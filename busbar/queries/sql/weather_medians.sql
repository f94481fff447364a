-- One row with the fill value of each weather variable.
-- uses: distinct_weather
SELECT
    coalesce(round_even(quantile_disc(temperature_2m, 0.5), 2), 0) AS temperature_2m,
    coalesce(round_even(quantile_disc(apparent_temperature, 0.5), 2), 0) AS apparent_temperature,
    coalesce(round_even(quantile_disc(shortwave_radiation, 0.5), 2), 0) AS shortwave_radiation,
    coalesce(round_even(quantile_disc(wind_speed_10m, 0.5), 2), 0) AS wind_speed_10m,
    coalesce(round_even(quantile_disc(wind_direction_10m, 0.5), 2), 0) AS wind_direction_10m,
    coalesce(round_even(quantile_disc(cloud_cover, 0.5), 2), 0) AS cloud_cover,
    coalesce(round_even(quantile_disc(precipitation, 0.5), 2), 0) AS precipitation,
    coalesce(round_even(quantile_disc(relative_humidity_2m, 0.5), 2), 0) AS relative_humidity_2m
FROM distinct_weather
