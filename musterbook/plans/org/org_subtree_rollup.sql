-- Total headcount and responses over each person's whole organisation, themself included.
WITH RECURSIVE people AS (
    SELECT upper(user_id) AS user_key, upper(supervisor_id) AS supervisor_key, * FROM org_flat
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
), walk AS (
    SELECT user_key, user_key AS reached, supervisor_key, 0 AS steps, [user_key] AS seen FROM people
    UNION ALL
    SELECT w.user_key, p.user_key, p.supervisor_key, w.steps + 1, list_append(w.seen, p.user_key)
    FROM walk w JOIN people p ON p.user_key = w.supervisor_key
    WHERE NOT list_contains(w.seen, p.user_key)
), owners AS (
    SELECT l.employee_id, min(p.user_key) AS user_key
    FROM org_link l JOIN people p ON p.user_key = upper(l.user_id)
    GROUP BY 1
), latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), done AS (
    SELECT user_key AS member,
           count(*) FILTER (questionnaire_id = 5) AS paired, count(*) FILTER (questionnaire_id = 11) AS pandemic
    FROM latest JOIN owners ON employee_id = observer_id
    GROUP BY user_key
)
SELECT reached AS user_key, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS team_size,
       coalesce(sum(paired), 0)::BIGINT AS paired, coalesce(sum(pandemic), 0)::BIGINT AS pandemic
FROM walk LEFT JOIN done ON member = walk.user_key
GROUP BY reached
