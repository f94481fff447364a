-- Each distinct request with its body and its features, where those are JSON objects.
SELECT *, CASE WHEN json_type(document, 'features') = 'OBJECT' THEN document -> 'features' END AS sent
FROM (
    SELECT DISTINCT
        request_id, received_at,
        CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body::JSON END AS document
    FROM score_requests
)
