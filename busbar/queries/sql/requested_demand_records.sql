-- The demand readings that match their request's region and window.
-- uses: demand_records
SELECT payload_id, run_at, timestamp, region, demand_mwh
FROM demand_records
WHERE record_type = 'D' AND demand_mwh IS NOT NULL AND respondent = region
    AND timestamp BETWEEN date_trunc('hour', run_at) - to_days(days_back) AND date_trunc('hour', run_at)
