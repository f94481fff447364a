-- Gold demand beside its quartiles and fences.
-- uses: gold_features
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT
        timestamp, region, demand_mwh,
        (SELECT quantile_cont(demand_mwh, 0.25) FROM gold_features) AS q1,
        (SELECT quantile_cont(demand_mwh, 0.75) FROM gold_features) AS q3
    FROM gold_features
)
