-- Append a load's cleaned roster counts to the stored history, and return all of it.
WITH grid AS (
    SELECT unit_id, TIMESTAMP '2024-03-24 23:00:00' AS loaded_at,
           unnest(['2024-03-04', '2024-03-11', '2024-03-18']::DATE[]) AS week_start
    FROM (SELECT DISTINCT unit_id FROM leader_roster)
)
SELECT * FROM load_history
UNION ALL
SELECT *, strftime(week_start, '%-m/%-d/%Y') || ' - ' || strftime(week_start + 6, '%-m/%-d/%Y'),
       (SELECT count(employee_id) FROM leader_roster r WHERE r.unit_id = g.unit_id AND r.week_start = g.week_start)
FROM grid g ANTI JOIN load_history USING (unit_id, loaded_at, week_start)
