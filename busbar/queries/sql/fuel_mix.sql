-- Generation totals by fuel group and the renewable share per region and time.
-- uses: silver_generation
WITH sums AS (
    SELECT
        timestamp, region,
        sum(generation_mwh) AS total,
        sum(generation_mwh * is_renewable) AS renewable,
        coalesce(sum(generation_mwh) FILTER (fuel_type = 'SUN'), 0) AS solar,
        coalesce(sum(generation_mwh) FILTER (fuel_type = 'WND'), 0) AS wind,
        coalesce(sum(generation_mwh) FILTER (fuel_type = 'NG'), 0) AS gas,
        coalesce(sum(generation_mwh) FILTER (fuel_type = 'COL'), 0) AS coal
    FROM silver_generation
    GROUP BY ALL
)
SELECT
    timestamp, region,
    round(total::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS total_gen_mwh,
    round(renewable::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS renewable_gen_mwh,
    CASE WHEN total_gen_mwh > 0
        THEN round((renewable_gen_mwh / total_gen_mwh * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        ELSE 0
    END AS renewable_pct,
    round(solar::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS solar_gen_mwh,
    round(wind::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS wind_gen_mwh,
    round(gas::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gas_gen_mwh,
    round(coal::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS coal_gen_mwh
FROM sums
