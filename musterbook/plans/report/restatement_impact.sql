-- List the published leader-weeks whose counts a run changes, and who thereby reaches their quota.
WITH quotas AS (
    SELECT week_start, employee_id, max(expected_observations_per_week) AS quota FROM leader_roster
    WHERE week_start IN ('2024-03-04', '2024-03-11')
    GROUP BY ALL
)
SELECT week_start, employee_id, count(*) FILTER (landed_at < '2024-03-13') AS rows_before, count(*) AS rows_after,
       quota, (count(DISTINCT response_id) FILTER (landed_at < '2024-03-13') < quota
               AND count(DISTINCT response_id) >= quota) IS TRUE AS reaches_quota
FROM quotas JOIN observations ON observer_id = employee_id AND date_trunc('week', observed_at)::DATE = week_start
WHERE questionnaire_id IN (5, 11) AND landed_at < '2024-03-20'
GROUP BY week_start, employee_id, quota
HAVING rows_after > rows_before
