-- The generation readings that match their request's region and window.
-- uses: generation_records
SELECT payload_id, run_at, timestamp, region, fuel_type, generation_mwh
FROM generation_records
WHERE fuel_type IS NOT NULL AND generation_mwh IS NOT NULL AND respondent = region
    AND timestamp BETWEEN date_trunc('hour', run_at) - to_days(days_back) AND date_trunc('hour', run_at)
