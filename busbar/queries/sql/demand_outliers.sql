-- The readings outside the interquartile fences.
-- uses: fenced_demand
SELECT timestamp, region, demand_mwh, if(demand_mwh < lower_fence, 'low', 'high') AS side
FROM fenced_demand
WHERE demand_mwh NOT BETWEEN lower_fence AND upper_fence
