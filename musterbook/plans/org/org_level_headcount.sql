-- Count the rows under each supervisor at each level of the flattened hierarchy, however deep.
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
), climb AS (
    SELECT row_ord, org_level + 1 AS level, upper(supervisor_id) AS supervisor_key, NULL::VARCHAR AS supervisor
    FROM named
    WHERE org_level >= 1
    UNION ALL
    SELECT c.row_ord, c.level - 1, p.supervisor_key, p.unique_name
    FROM climb c JOIN people p ON p.user_key = c.supervisor_key
    WHERE c.level > 1
), cells AS (
    SELECT row_ord, org_level, unnest(range(1, org_level + 1))::INT AS level FROM named
)
SELECT level AS supervisor_level, supervisor, count(*) AS headcount,
       count(*) FILTER (org_level = level) AS direct_reports
FROM cells LEFT JOIN climb USING (row_ord, level)
GROUP BY level, supervisor
