-- Give weekly compliance rates for each supervisor, director and unit, and for the company.
SELECT week_start,
       CASE grouping(unit_id, director, direct_supervisor)
            WHEN 7 THEN 'company' WHEN 3 THEN 'unit' WHEN 1 THEN 'director' ELSE 'supervisor' END AS tier,
       unit_id, director, direct_supervisor,
       count(DISTINCT employee_id) AS leaders,
       count(DISTINCT employee_id) FILTER (leader_compliance IN ('100%', '0%')) AS decided,
       count(DISTINCT employee_id) FILTER (leader_compliance = '100%') AS compliant,
       compliant / nullif(decided, 0) AS compliance_rate
FROM leader_roster
WHERE employee_id IS NOT NULL
GROUP BY week_start, ROLLUP (unit_id, director, direct_supervisor)
