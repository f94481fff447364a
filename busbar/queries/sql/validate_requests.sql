-- The status of every scoring request.
-- uses: request_bodies, request_values, model_features
WITH compared AS (
    SELECT
        request_id, document, sent,
        list_sort([name FOR name IN required IF NOT list_contains(json_keys(sent), name)]) AS lacking,
        list_sort([name FOR name IN list_distinct(json_keys(sent)) IF NOT list_contains(required, name)]) AS extra
    FROM (SELECT *, (SELECT list(feature) FROM model_features) AS required FROM request_bodies)
)
SELECT
    request_id,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN sent IS NULL OR len(list_distinct(json_keys(document))) > 1 THEN 'bad_fields'
        WHEN request_id IN (SELECT request_id FROM request_values WHERE value IS NULL) THEN 'bad_value'
        WHEN len(lacking) + len(extra) > 0 THEN 'feature_mismatch'
        ELSE 'ok'
    END AS status,
    if(sent IS NULL, NULL, lacking) AS missing,
    extra
FROM compared
