-- Find each leader's unbroken runs of missed weeks, and mark those that are still going.
WITH missed AS (
    SELECT employee_id, week_start,
           week_start - 7 * (row_number() OVER (PARTITION BY employee_id ORDER BY week_start))::INT AS island
    FROM leader_roster
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id, week_start
    HAVING bool_or(leader_compliance = '0%') AND NOT bool_or(leader_compliance = '100%')
)
SELECT employee_id, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS weeks_missed,
       max(week_start) = (SELECT max(week_start) FROM leader_roster) AS is_ongoing
FROM missed
GROUP BY employee_id, island
