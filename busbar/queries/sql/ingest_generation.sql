-- Bronze generation after the landed responses have been merged in.
-- uses: parse_generation_payloads
SELECT * REPLACE (if(isnan(generation_mwh), NULL, generation_mwh) AS generation_mwh) FROM bronze_generation
UNION ALL
SELECT timestamp, region, fuel_type, generation_mwh, run_at, 'EIA_API'
FROM parse_generation_payloads ANTI JOIN bronze_generation USING (timestamp, region, fuel_type)
QUALIFY rank() OVER (PARTITION BY timestamp, region, fuel_type ORDER BY run_at) = 1
