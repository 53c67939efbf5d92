-- Follow every chain to its end, to find loops, broken links and wrongly stated levels.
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
), ends AS (
    SELECT user_key, reached, steps,
           CASE WHEN supervisor_key IS NULL THEN 'rooted'
                WHEN supervisor_key = user_key THEN 'in_loop'
                WHEN list_contains(seen, supervisor_key) THEN 'under_loop'
                ELSE 'broken' END AS status
    FROM walk
    QUALIFY steps = max(steps) OVER (PARTITION BY user_key)
)
SELECT user_key, status, CASE WHEN status IN ('rooted', 'broken') THEN reached END AS top_key,
       CASE WHEN status IN ('rooted', 'broken') THEN steps END AS chain_depth, org_level,
       (status = 'rooted' AND org_level = steps) IS TRUE AS level_ok
FROM ends JOIN people USING (user_key)
