-- The last value that each request sends for each name, as a number if it is one.
-- uses: request_bodies
WITH members AS (
    SELECT
        request_id,
        unnest(json_keys(sent)) AS feature,
        generate_subscripts(json_keys(sent), 1) AS sent_place,
        unnest(sent -> '$.*') AS member,
        unnest(sent ->> '$.*') AS text
    FROM request_bodies
)
SELECT
    request_id, feature,
    CASE WHEN json_type(member) = 'BOOLEAN' THEN (text = 'true')::INT ELSE
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
    END AS value
FROM members
QUALIFY row_number() OVER (PARTITION BY request_id, feature ORDER BY sent_place DESC) = 1
