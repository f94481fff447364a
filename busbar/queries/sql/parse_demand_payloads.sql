-- The usable demand readings of the landed responses.
-- uses: demand_records
SELECT payload_id, run_at, timestamp, region, demand_mwh
FROM demand_records
WHERE record_type = 'D' AND timestamp IS NOT NULL AND demand_mwh IS NOT NULL
