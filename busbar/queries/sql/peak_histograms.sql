-- Demand histograms for peak and off-peak hours.
-- uses: gold_features
WITH samples AS (
    SELECT is_peak_hour, demand_mwh AS value, 40 AS bins FROM gold_features
), ranges AS (
    SELECT
        is_peak_hour, bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM samples
    GROUP BY ALL
), counts AS (
    SELECT is_peak_hour, least(floor((value - low) / (high - low) * bins), bins - 1)::INT AS bin, count(*) AS row_count
    FROM samples JOIN ranges USING (is_peak_hour, bins)
    GROUP BY ALL
)
SELECT
    is_peak_hour, bin,
    low + bin * (high - low) / bins AS bin_start,
    low + (bin + 1) * (high - low) / bins AS bin_end,
    coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN counts USING (is_peak_hour, bin)
