-- The usable generation readings of the landed responses.
-- uses: generation_records
SELECT payload_id, run_at, timestamp, region, fuel_type, generation_mwh
FROM generation_records
WHERE fuel_type IS NOT NULL AND timestamp IS NOT NULL AND generation_mwh IS NOT NULL
