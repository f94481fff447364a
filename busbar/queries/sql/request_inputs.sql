-- The ordered model inputs of every valid request.
-- uses: validate_requests, request_values, model_features
SELECT request_id, list(if(place BETWEEN 9 AND 13, trunc(value), value) ORDER BY place) AS features
FROM request_values JOIN model_features USING (feature) JOIN validate_requests USING (request_id)
WHERE status = 'ok'
GROUP BY ALL
