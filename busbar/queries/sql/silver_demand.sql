-- One positive demand reading per region and time.
-- uses: typed_demand
SELECT
    *,
    hour(timestamp)::INT AS hour_of_day,
    (dayofweek(timestamp) + 1)::INT AS day_of_week,
    month(timestamp)::INT AS month_of_year
FROM typed_demand
WHERE timestamp IS NOT NULL AND region IS NOT NULL AND demand_mwh > 0
QUALIFY row_number() OVER (PARTITION BY timestamp, region ORDER BY ingested_at, demand_mwh, source) = 1
