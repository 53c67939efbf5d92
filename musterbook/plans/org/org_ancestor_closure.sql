-- List every person with every manager above them, for roll-ups and access rules.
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
)
SELECT w.user_key, reached AS ancestor_key, steps, full_name AS ancestor_name
FROM walk w JOIN people p ON p.user_key = w.reached
WHERE steps > 0
