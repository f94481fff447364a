-- One labelled generation reading per region, time and spelling of a fuel.
WITH winners AS (
    SELECT *
    FROM bronze_generation
    WHERE timestamp IS NOT NULL AND region IS NOT NULL AND fuel_type IS NOT NULL
        AND isfinite(generation_mwh) AND generation_mwh >= -100
    QUALIFY row_number() OVER (
        PARTITION BY timestamp, region, fuel_type ORDER BY ingested_at, generation_mwh, source
    ) = 1
)
SELECT
    * REPLACE (upper(trim(fuel_type, ' ')) AS fuel_type),
    (winners.fuel_type IN ('SUN', 'WND', 'WAT', 'GEO'))::INT AS is_renewable,
    hour(timestamp)::INT AS hour_of_day,
    (dayofweek(timestamp) + 1)::INT AS day_of_week,
    month(timestamp)::INT AS month_of_year
FROM winners
