-- Every numeric gold cell as a row, nulls included.
-- uses: gold_features
SELECT *
FROM (SELECT timestamp, region, COLUMNS(* EXCLUDE (timestamp, region, wind_category))::DOUBLE FROM gold_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (timestamp, region)))
