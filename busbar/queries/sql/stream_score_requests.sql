-- One answer for every request.
-- uses: validate_requests, request_bodies, score_demand_requests
SELECT request_id, request_bodies.received_at, status, model_uri, predicted_demand_mwh
FROM validate_requests JOIN request_bodies USING (request_id) LEFT JOIN score_demand_requests USING (request_id)
