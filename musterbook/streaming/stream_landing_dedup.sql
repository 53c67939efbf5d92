-- Drop redelivered rows from the observation stream, and mark those too late for their week.
SELECT DISTINCT response_id, landed_at, questionnaire_id, observer_id, observed_at,
       date_trunc('week', observed_at)::DATE AS week_start,
       CASE WHEN observed_at IS NULL THEN 'undated'
            WHEN landed_at >= week_start + 21 THEN 'closed'
            ELSE 'open' END AS status
FROM observations
