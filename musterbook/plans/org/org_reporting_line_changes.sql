-- Find everyone whose chain of command changed between two downloads, even through a move higher up.
WITH RECURSIVE old_people AS (
    SELECT upper(user_id) AS user_key, upper(supervisor_id) AS supervisor_key, * FROM org_previous
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
), new_people AS (
    SELECT upper(user_id) AS user_key, upper(supervisor_id) AS supervisor_key, * FROM org_flat
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
), old_walk AS (
    SELECT user_key, user_key AS reached, supervisor_key, 0 AS steps, [user_key] AS seen FROM old_people
    UNION ALL
    SELECT w.user_key, p.user_key, p.supervisor_key, w.steps + 1, list_append(w.seen, p.user_key)
    FROM old_walk w JOIN old_people p ON p.user_key = w.supervisor_key
    WHERE NOT list_contains(w.seen, p.user_key)
), new_walk AS (
    SELECT user_key, user_key AS reached, supervisor_key, 0 AS steps, [user_key] AS seen FROM new_people
    UNION ALL
    SELECT w.user_key, p.user_key, p.supervisor_key, w.steps + 1, list_append(w.seen, p.user_key)
    FROM new_walk w JOIN new_people p ON p.user_key = w.supervisor_key
    WHERE NOT list_contains(w.seen, p.user_key)
)
SELECT user_key, old_chain, new_chain,
       list_min([
           place FOR place IN range(1, len(old_chain) + 2) IF old_chain[place] IS DISTINCT FROM new_chain[place]
       ])::INT AS first_change
FROM (SELECT user_key, arg_max(seen, steps)[2:] AS old_chain FROM old_walk GROUP BY user_key)
JOIN (SELECT user_key, arg_max(seen, steps)[2:] AS new_chain FROM new_walk GROUP BY user_key) USING (user_key)
WHERE old_chain <> new_chain
