-- Each region's renewable share of all its generation.
-- uses: silver_generation
SELECT region, round((renewable / nullif(total, 0) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS renewable_pct
FROM (
    SELECT region, sum(generation_mwh * is_renewable) AS renewable, sum(generation_mwh) AS total
    FROM silver_generation
    GROUP BY ALL
)
