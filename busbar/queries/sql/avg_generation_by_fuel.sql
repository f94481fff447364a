-- Mean finite raw generation per fuel code as written.
SELECT fuel_type, round(avg(generation_mwh) FILTER (isfinite(generation_mwh))) AS avg_mwh
FROM bronze_generation
GROUP BY ALL
