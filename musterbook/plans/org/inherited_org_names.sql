-- Give everyone without an organisation name that of their nearest manager who has one.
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
), own_names AS (
    SELECT upper(user_id) AS user_key, org_name FROM org_names
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
)
SELECT w.user_key, coalesce(arg_min(org_name, steps) FILTER (org_name <> ''), '') AS org_name,
       arg_min(reached, steps) FILTER (org_name <> '') AS source_key, min(steps) FILTER (org_name <> '') AS steps
FROM walk w LEFT JOIN own_names n ON n.user_key = w.reached
GROUP BY w.user_key
