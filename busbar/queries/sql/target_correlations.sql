-- Fourteen gold columns ranked by their correlation with demand.
-- uses: correlation_matrix
SELECT
    feature_b AS feature,
    round_even(matrix.correlation, 3) AS correlation,
    (row_number() OVER (ORDER BY matrix.correlation DESC NULLS LAST, feature_b))::INT AS position
FROM correlation_matrix AS matrix
WHERE feature_a = 'demand_mwh' AND feature_b != 'demand_mwh'
