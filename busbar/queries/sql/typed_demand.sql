-- Bronze demand with its text read as a number.
SELECT
    timestamp, region,
    CASE WHEN regexp_full_match(demand_mwh, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(demand_mwh AS DOUBLE)) THEN TRY_CAST(demand_mwh AS DOUBLE) END AS demand_mwh,
    ingested_at, source
FROM bronze_demand
