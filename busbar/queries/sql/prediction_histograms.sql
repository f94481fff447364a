-- Histograms of predicted and actual demand over the test period.
-- uses: score_gold_features
WITH samples AS (
    SELECT unnest(['predicted', 'actual']) AS series, unnest([predicted_demand_mwh, demand_mwh]) AS value, 50 AS bins
    FROM score_gold_features
    WHERE split = 'test'
), ranges AS (
    SELECT
        series, bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM samples
    GROUP BY ALL
), counts AS (
    SELECT series, least(floor((value - low) / (high - low) * bins), bins - 1)::INT AS bin, count(*) AS row_count
    FROM samples JOIN ranges USING (series, bins)
    GROUP BY ALL
)
SELECT
    series, bin,
    low + bin * (high - low) / bins AS bin_start,
    low + (bin + 1) * (high - low) / bins AS bin_end,
    coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN counts USING (series, bin)
