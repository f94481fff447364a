-- Mean renewable share and output per region, against the average region.
-- uses: gold_features
SELECT *, avg(renewable_pct) OVER () AS all_regions_pct
FROM (
    SELECT
        region,
        round_even(avg(renewable_pct), 1) AS renewable_pct,
        round_even(avg(solar_gen_mwh), 1) AS solar_gen_mwh,
        round_even(avg(wind_gen_mwh), 1) AS wind_gen_mwh,
        round_even(avg(coal_gen_mwh), 1) AS coal_gen_mwh
    FROM gold_features
    GROUP BY ALL
)
