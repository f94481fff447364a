-- Each region's generation and output-weighted emission factor per clock hour.
-- uses: silver_generation
SELECT
    date_trunc('hour', reading.timestamp) AS timestamp, region,
    sum(reading.generation_mwh) AS generation_mwh,
    sum(reading.generation_mwh * factor.gco2_per_kwh) / sum(reading.generation_mwh) AS gco2_per_kwh
FROM silver_generation reading JOIN emission_factors factor USING (fuel_type)
WHERE reading.generation_mwh > 0
GROUP BY 1, 2
