-- Merge the new org download into the stored people table, which starts from the previous download.
WITH old_people AS (
    SELECT upper(user_id) AS user_key, upper(supervisor_id) AS supervisor_key, * FROM org_previous
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
), new_people AS (
    SELECT upper(user_id) AS user_key, upper(supervisor_id) AS supervisor_key, * FROM org_flat
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
)
SELECT n.user_key, n.org_level, n.cost_center, n.full_name, n.job_title, n.supervisor_key,
       CASE WHEN o.user_key IS NULL THEN 'inserted'
            WHEN n.org_level IS DISTINCT FROM o.org_level
              OR n.cost_center IS DISTINCT FROM o.cost_center
              OR n.full_name IS DISTINCT FROM o.full_name
              OR n.job_title IS DISTINCT FROM o.job_title
              OR n.supervisor_key IS DISTINCT FROM o.supervisor_key THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM new_people n LEFT JOIN old_people o ON o.user_key = n.user_key
UNION ALL
SELECT user_key, org_level, cost_center, full_name, job_title, supervisor_key, 'departed'
FROM old_people ANTI JOIN new_people USING (user_key)
