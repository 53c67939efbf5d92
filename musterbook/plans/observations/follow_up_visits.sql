-- Show for each response that asks for a follow-up when its worker was next observed, and how that went.
WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
)
SELECT worker_id, response_id, observed_at, at_risk_count,
       lead(response_id) OVER in_time AS next_response_id, lead(observed_at) OVER in_time AS next_observed_at,
       lead(at_risk_count) OVER in_time AS next_at_risk_count,
       (next_observed_at::DATE - observed_at::DATE)::INT AS days_until
FROM latest
WHERE worker_id IS NOT NULL AND observed_at IS NOT NULL
WINDOW in_time AS (PARTITION BY worker_id ORDER BY observed_at, response_id)
QUALIFY upper(follow_up) = 'Y'
