-- List the observations behind each leader's week, with one empty row for a week without any.
WITH listed AS (
    SELECT DISTINCT week_start, employee_id FROM leader_roster WHERE employee_id IS NOT NULL
), feeds AS (
    SELECT *, CASE questionnaire_id WHEN 5 THEN 'paired' ELSE 'pandemic' END AS feed
    FROM observations
    WHERE questionnaire_id IN (5, 11)
)
SELECT week_start, employee_id, feed, response_id, observed_at, landed_at, site, at_risk_count
FROM listed
LEFT JOIN feeds ON observer_id = employee_id AND date_trunc('week', observed_at)::DATE = week_start
