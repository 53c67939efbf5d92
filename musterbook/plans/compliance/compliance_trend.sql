-- Follow each unit's rate from week to week, with a four-week rolling rate and a rank among units.
WITH weeks AS (
    SELECT unit_id, week_start, count(DISTINCT employee_id) AS decided,
           count(DISTINCT employee_id) FILTER (leader_compliance = '100%') AS compliant,
           compliant / decided AS compliance_rate
    FROM leader_roster
    WHERE employee_id IS NOT NULL AND leader_compliance IN ('100%', '0%')
    GROUP BY unit_id, week_start
)
SELECT *,
       (SELECT compliance_rate FROM weeks p
        WHERE p.unit_id = w.unit_id AND p.week_start = w.week_start - 7) AS previous_rate,
       (SELECT sum(compliant) / sum(decided) FROM weeks p
        WHERE p.unit_id = w.unit_id AND p.week_start BETWEEN w.week_start - 21 AND w.week_start) AS rolling_rate,
       rank() OVER (PARTITION BY week_start ORDER BY compliance_rate DESC) AS unit_rank
FROM weeks w
