-- Count who stayed, returned, joined and left each unit between one export and the next.
WITH listed AS (
    SELECT DISTINCT unit_id, week_start, employee_id FROM leader_roster WHERE employee_id IS NOT NULL
), exports AS (
    SELECT unit_id, week_start, list(employee_id) AS members FROM listed GROUP BY ALL
), compared AS (
    SELECT *, lag(week_start) OVER in_time AS previous_week, lag(members, 1, []) OVER in_time AS last_time,
           coalesce(flatten(list(members) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM exports
    WINDOW in_time AS (PARTITION BY unit_id ORDER BY week_start)
)
SELECT unit_id, week_start, previous_week, len(members) AS leaders,
       len(list_intersect(members, last_time)) AS stayed,
       len(list_intersect(members, ever)) - stayed AS returned,
       leaders - stayed - returned AS joined,
       len(last_time) - stayed AS departed
FROM compared
