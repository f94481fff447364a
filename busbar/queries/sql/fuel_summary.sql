-- Mean clean generation per fuel and renewable flag.
-- uses: silver_generation
SELECT
    fuel_type, is_renewable,
    round((avg(generation_mwh))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_mwh,
    count(*) AS row_count
FROM silver_generation
GROUP BY ALL
