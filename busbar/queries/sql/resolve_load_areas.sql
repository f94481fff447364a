-- The area code of every European load request.
SELECT payload_id, country, area_code, CASE WHEN area_code IS NULL THEN 'unknown_country' END AS error
FROM load_payloads LEFT JOIN load_areas USING (country)
