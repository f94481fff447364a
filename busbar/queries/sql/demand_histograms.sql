-- Histograms and medians of demand, log demand and the demand ratio.
-- uses: gold_values
WITH samples AS (
    SELECT feature, value, if(feature = 'demand_vs_roll_mean', 50, 40) AS bins
    FROM gold_values
    WHERE feature IN ('demand_mwh', 'demand_log', 'demand_vs_roll_mean')
), ranges AS (
    SELECT
        feature, bins, median(value) AS median,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM samples
    GROUP BY ALL
), counts AS (
    SELECT feature, least(floor((value - low) / (high - low) * bins), bins - 1)::INT AS bin, count(*) AS row_count
    FROM samples JOIN ranges USING (feature, bins)
    GROUP BY ALL
)
SELECT
    feature, bin,
    low + bin * (high - low) / bins AS bin_start,
    low + (bin + 1) * (high - low) / bins AS bin_end,
    coalesce(row_count, 0) AS row_count,
    median
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
