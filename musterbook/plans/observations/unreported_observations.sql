-- List the responses that earn nobody credit in the weekly report, each with the first reason.
WITH latest AS (
    SELECT *, date_trunc('week', observed_at)::DATE AS week_start,
           min(landed_at) OVER (PARTITION BY response_id) AS first_landed_at
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), judged AS (
    SELECT response_id, CASE questionnaire_id WHEN 5 THEN 'paired' ELSE 'pandemic' END AS feed,
           observer_id, week_start, first_landed_at,
           CASE WHEN observed_at IS NULL THEN 'no_time'
                WHEN observer_id IS NULL THEN 'no_observer'
                WHEN NOT EXISTS (SELECT 1 FROM leader_roster r WHERE r.employee_id = o.observer_id)
                    THEN 'never_listed'
                WHEN NOT EXISTS (
                    SELECT 1 FROM leader_roster r WHERE r.employee_id = o.observer_id AND r.week_start = o.week_start
                ) THEN 'not_listed_that_week'
                WHEN first_landed_at >= week_start + 21 THEN 'landed_after_close' END AS reason
    FROM latest o
    WHERE questionnaire_id IN (5, 11)
)
SELECT * FROM judged WHERE reason IS NOT NULL
