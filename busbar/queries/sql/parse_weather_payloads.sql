-- One row per hour of the weather responses with even arrays and real times.
WITH documents AS (
    -- Reversed, so that of repeated names the last is found.
    SELECT
        *,
        json_extract(if(json_valid(payload), payload, NULL), 'hourly') AS hourly,
        list_reverse(json_keys(hourly)) AS names,
        list_reverse(json_extract(hourly, '$.*')) AS cells
    FROM weather_payloads
), hours AS (
    SELECT
        payload_id, run_at, endpoint, region,
        generate_subscripts(cells[list_position(names, 'time')] ->> '$[*]', 1)::INT AS position,
        unnest(cells[list_position(names, 'time')] ->> '$[*]') AS time_text,
        unnest(cells[list_position(names, 'temperature_2m')] -> '$[*]') AS temperature_2m,
        unnest(cells[list_position(names, 'apparent_temperature')] -> '$[*]') AS apparent_temperature,
        unnest(cells[list_position(names, 'shortwave_radiation')] -> '$[*]') AS shortwave_radiation,
        unnest(cells[list_position(names, 'wind_speed_10m')] -> '$[*]') AS wind_speed_10m,
        unnest(cells[list_position(names, 'wind_direction_10m')] -> '$[*]') AS wind_direction_10m,
        unnest(cells[list_position(names, 'cloud_cover')] -> '$[*]') AS cloud_cover,
        unnest(cells[list_position(names, 'precipitation')] -> '$[*]') AS precipitation,
        unnest(cells[list_position(names, 'relative_humidity_2m')] -> '$[*]') AS relative_humidity_2m
    FROM documents
    WHERE list_unique([json_array_length(a) FOR a IN cells IF json_type(a) = 'ARRAY']) = 1
)
SELECT
    payload_id, position, run_at, endpoint,
    try_strptime(time_text, '%Y-%m-%dT%H:%M') AS timestamp,
    region,
    TRY_CAST(temperature_2m::VARCHAR AS DOUBLE) AS temperature_2m,
    TRY_CAST(apparent_temperature::VARCHAR AS DOUBLE) AS apparent_temperature,
    TRY_CAST(shortwave_radiation::VARCHAR AS DOUBLE) AS shortwave_radiation,
    TRY_CAST(wind_speed_10m::VARCHAR AS DOUBLE) AS wind_speed_10m,
    TRY_CAST(wind_direction_10m::VARCHAR AS DOUBLE) AS wind_direction_10m,
    TRY_CAST(cloud_cover::VARCHAR AS DOUBLE) AS cloud_cover,
    TRY_CAST(precipitation::VARCHAR AS DOUBLE) AS precipitation,
    TRY_CAST(relative_humidity_2m::VARCHAR AS DOUBLE) AS relative_humidity_2m
FROM hours
WHERE time_text IS NOT NULL
QUALIFY bool_and(time_text IS NOT DISTINCT FROM strftime(timestamp, '%Y-%m-%dT%H:%M')) OVER (PARTITION BY payload_id)
