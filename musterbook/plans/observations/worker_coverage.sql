-- Show how often and how recently each employee was observed, including those who never were.
WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), visits AS (
    SELECT worker_id, observer_id, observed_at,
           observed_at::DATE - lag(observed_at::DATE) OVER (PARTITION BY worker_id ORDER BY observed_at) AS gap
    FROM latest
    WHERE questionnaire_id IN (5, 11) AND observed_at IS NOT NULL
)
SELECT employee_id, count(observed_at) AS times_observed, count(DISTINCT observer_id) AS observers,
       max(observed_at) AS last_observed_at, max(gap)::INT AS longest_gap_days
FROM (SELECT DISTINCT employee_id FROM org_link WHERE employee_id IS NOT NULL)
LEFT JOIN visits ON worker_id = employee_id
GROUP BY employee_id
