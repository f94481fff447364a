-- Bronze demand after the landed responses have been merged in.
-- uses: typed_demand, parse_demand_payloads
SELECT * FROM typed_demand
UNION ALL
SELECT timestamp, region, demand_mwh, run_at, 'EIA_API'
FROM parse_demand_payloads ANTI JOIN bronze_demand USING (timestamp, region)
QUALIFY rank() OVER (PARTITION BY timestamp, region ORDER BY run_at) = 1
