-- The records of the demand responses that are whole and have no impossible period.
WITH records AS (
    SELECT * EXCLUDE (payload), unnest(if(json_valid(payload), payload, NULL) -> '$.response.data[*]') AS record
    FROM demand_payloads
), texts AS (
    -- Reversed, so that of repeated names the last is found.
    SELECT
        *,
        list_reverse(json_keys(record)) AS names,
        list_reverse(record ->> '$.*') AS cells,
        cells[list_position(names, 'period')] AS period,
        cells[list_position(names, 'value')] AS value
    FROM records
)
SELECT
    payload_id, run_at, days_back, region,
    try_strptime(period, '%Y-%m-%dT%H') AS timestamp,
    cells[list_position(names, 'type')] AS record_type,
    cells[list_position(names, 'respondent')] AS respondent,
    CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS demand_mwh
FROM texts
QUALIFY bool_and(period IS NOT DISTINCT FROM strftime(timestamp, '%Y-%m-%dT%H')) OVER (PARTITION BY payload_id)
