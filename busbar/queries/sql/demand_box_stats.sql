-- Quartiles, fences, whiskers and outlier share of demand.
-- uses: fenced_demand
SELECT
    count(*) AS total_rows, max(q1) AS q1, median(demand_mwh) AS median, max(q3) AS q3,
    max(lower_fence) AS lower_fence, max(upper_fence) AS upper_fence,
    min(demand_mwh) FILTER (inside) AS whisker_low, max(demand_mwh) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count, 100 * avg((NOT inside)::INT) AS outlier_pct
FROM (SELECT *, demand_mwh BETWEEN lower_fence AND upper_fence AS inside FROM fenced_demand)
