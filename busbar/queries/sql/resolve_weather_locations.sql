-- The coordinates of every weather request.
SELECT
    payload_id, region,
    CASE WHEN own THEN request.lat ELSE listed.lat END AS lat,
    CASE WHEN own THEN request.lon ELSE listed.lon END AS lon,
    CASE WHEN NOT own AND listed.lat IS NULL THEN 'unknown_region' END AS error
FROM (SELECT *, lat IS NOT NULL AND lon IS NOT NULL AS own FROM weather_payloads) AS request
LEFT JOIN grid_regions AS listed USING (region)
