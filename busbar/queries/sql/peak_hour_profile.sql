-- Mean demand for all 24 hours, split into peak and off-peak.
-- uses: gold_features
WITH hours AS (
    SELECT
        hour_of_day::INT AS hour_of_day,
        (hour_of_day BETWEEN 7 AND 10 OR hour_of_day BETWEEN 17 AND 21)::INT AS peak,
        coalesce(avg(demand_mwh), 0) AS mean
    FROM range(24) AS clock(hour_of_day) LEFT JOIN gold_features USING (hour_of_day)
    GROUP BY ALL
)
SELECT
    hour_of_day, peak AS is_peak_hour,
    mean * (1 - peak) AS off_peak_mwh, mean * peak AS peak_mwh, mean AS mean_demand_mwh
FROM hours
