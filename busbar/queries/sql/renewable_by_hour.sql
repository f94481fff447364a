-- Mean renewable share by hour of day.
-- uses: gold_features
SELECT hour_of_day, avg(renewable_pct) AS avg_renewable_pct FROM gold_features GROUP BY ALL
