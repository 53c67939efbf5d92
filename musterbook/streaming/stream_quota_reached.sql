-- Announce the moment at which each leader's landed responses reach the week's quota.
WITH quotas AS (
    SELECT week_start, employee_id, max(expected_observations_per_week) AS quota FROM leader_roster GROUP BY ALL
), credits AS (
    SELECT date_trunc('week', observed_at)::DATE AS week_start, observer_id AS employee_id, response_id,
           min(landed_at) AS reached_at
    FROM observations
    WHERE questionnaire_id IN (5, 11)
    GROUP BY ALL
)
SELECT week_start, employee_id, quota, reached_at, reached_at < week_start + 7 AS in_time
FROM quotas JOIN credits USING (week_start, employee_id)
QUALIFY row_number() OVER (PARTITION BY week_start, employee_id ORDER BY reached_at) = quota
