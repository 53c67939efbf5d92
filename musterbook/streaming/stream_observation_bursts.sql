-- Detect sittings of three or more responses, a sign of form-filling or of a shared sign-in.
WITH moments AS (
    SELECT observer_id, observed_at, response_id,
           observed_at - lag(observed_at) OVER (PARTITION BY observer_id ORDER BY observed_at) AS pause
    FROM observations
    WHERE observer_id IS NOT NULL AND observed_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER in_time AS sitting
    FROM moments
    WINDOW in_time AS (PARTITION BY observer_id ORDER BY observed_at)
)
SELECT observer_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(DISTINCT response_id) AS responses
FROM numbered
GROUP BY observer_id, sitting
HAVING responses >= 3
