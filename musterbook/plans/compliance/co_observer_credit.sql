-- Find the weeks in which a leader fell short, but joined other leaders' visits without credit.
WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), visits AS (
    SELECT *, date_trunc('week', observed_at)::DATE AS week FROM latest WHERE questionnaire_id IN (5, 11)
), counted AS (
    SELECT week_start, employee_id, max(expected_observations_per_week) AS quota,
           (SELECT count(*) FROM visits WHERE week = week_start AND observer_id = employee_id) AS filed,
           (SELECT count(*) FROM visits
            WHERE week = week_start AND co_observer_id = employee_id
              AND observer_id IS DISTINCT FROM co_observer_id) AS joined
    FROM leader_roster
    GROUP BY week_start, employee_id
)
SELECT *, filed + joined >= quota AS would_meet FROM counted WHERE filed < quota AND joined > 0
