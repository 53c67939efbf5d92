-- Prepare the org sheet for reporting and replace the stored hierarchy table with it.
WITH RECURSIVE named AS (
    SELECT *, CASE WHEN count(*) OVER namesakes = 1 THEN full_name
                   ELSE full_name || row_number() OVER (namesakes ORDER BY user_id NULLS LAST, row_ord)
              END AS unique_name
    FROM org_flat
    WINDOW namesakes AS (PARTITION BY lower(full_name))
), people AS (
    SELECT upper(user_id) AS user_key, upper(supervisor_id) AS supervisor_key, * FROM named
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
), own_names AS (
    SELECT upper(user_id) AS user_key, org_name FROM org_names
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
), climb AS (
    SELECT row_ord, org_level + 1 AS level, upper(supervisor_id) AS supervisor_key, NULL::VARCHAR AS supervisor
    FROM named
    WHERE org_level BETWEEN 1 AND 9
    UNION ALL
    SELECT c.row_ord, c.level - 1, p.supervisor_key, p.unique_name
    FROM climb c JOIN people p ON p.user_key = c.supervisor_key
    WHERE c.level > 1
)
SELECT row_ord, org_level, user_id, full_name, unique_name, supervisor_id, coalesce(org_name, '') AS org_name,
       CASE WHEN org_level BETWEEN 1 AND 9 THEN max(supervisor) FILTER (level = 1) ELSE '' END AS level1_supv,
       CASE WHEN org_level BETWEEN 2 AND 9 THEN max(supervisor) FILTER (level = 2) ELSE '' END AS level2_supv,
       CASE WHEN org_level BETWEEN 3 AND 9 THEN max(supervisor) FILTER (level = 3) ELSE '' END AS level3_supv,
       CASE WHEN org_level BETWEEN 4 AND 9 THEN max(supervisor) FILTER (level = 4) ELSE '' END AS level4_supv,
       CASE WHEN org_level BETWEEN 5 AND 9 THEN max(supervisor) FILTER (level = 5) ELSE '' END AS level5_supv,
       CASE WHEN org_level BETWEEN 6 AND 9 THEN max(supervisor) FILTER (level = 6) ELSE '' END AS level6_supv,
       CASE WHEN org_level BETWEEN 7 AND 9 THEN max(supervisor) FILTER (level = 7) ELSE '' END AS level7_supv,
       CASE WHEN org_level BETWEEN 8 AND 9 THEN max(supervisor) FILTER (level = 8) ELSE '' END AS level8_supv,
       CASE WHEN org_level BETWEEN 9 AND 9 THEN max(supervisor) FILTER (level = 9) ELSE '' END AS level9_supv
FROM named
LEFT JOIN own_names ON user_key = upper(user_id)
LEFT JOIN climb USING (row_ord)
GROUP BY 1, 2, 3, 4, 5, 6, 7
