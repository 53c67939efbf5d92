-- Give the new and the previous org download unique names, and sum up how they differ.
WITH new_sheet AS (
    SELECT *, CASE WHEN count(*) OVER namesakes = 1 THEN full_name
                   ELSE full_name || row_number() OVER (namesakes ORDER BY user_id NULLS LAST, row_ord)
              END AS unique_name
    FROM org_flat
    WINDOW namesakes AS (PARTITION BY lower(full_name))
), old_sheet AS (
    SELECT *, CASE WHEN count(*) OVER namesakes = 1 THEN full_name
                   ELSE full_name || row_number() OVER (namesakes ORDER BY user_id NULLS LAST, row_ord)
              END AS unique_name
    FROM org_previous
    WINDOW namesakes AS (PARTITION BY lower(full_name))
), stacked AS (
    SELECT *, row_number() OVER (PARTITION BY is_new, user_id ORDER BY row_ord) AS nth
    FROM (SELECT true AS is_new, * FROM new_sheet UNION ALL SELECT false, * FROM old_sheet)
), copies AS (
    SELECT count(*) FILTER (is_new) AS in_new, count(*) FILTER (NOT is_new) AS in_old
    FROM stacked
    GROUP BY org_level, cost_center, user_id, full_name, unique_name, job_title, supervisor_id
), pairs AS (
    SELECT (n.org_level IS DISTINCT FROM o.org_level)::INT
           + (n.cost_center IS DISTINCT FROM o.cost_center)::INT
           + (n.full_name IS DISTINCT FROM o.full_name)::INT
           + (n.unique_name IS DISTINCT FROM o.unique_name)::INT
           + (n.job_title IS DISTINCT FROM o.job_title)::INT
           + (n.supervisor_id IS DISTINCT FROM o.supervisor_id)::INT AS cells,
           n.full_name = o.full_name AND n.unique_name <> o.unique_name AS is_renumbered
    FROM stacked n JOIN stacked o ON n.user_id IS NOT DISTINCT FROM o.user_id AND n.nth = o.nth
    WHERE n.is_new AND NOT o.is_new
)
SELECT coalesce(sum(in_new), 0)::BIGINT AS new_rows, coalesce(sum(in_old), 0)::BIGINT AS old_rows,
       coalesce(sum(in_new) FILTER (in_old = 0), 0)::BIGINT AS new_only,
       coalesce(sum(in_old) FILTER (in_new = 0), 0)::BIGINT AS old_only,
       count(*) FILTER (in_new + in_old = 1) AS singletons,
       (SELECT coalesce(sum(cells), 0)::BIGINT FROM pairs) AS differing_cells,
       (SELECT count(*) FROM pairs WHERE is_renumbered) AS renumbered,
       count(*) FILTER (in_new <> in_old) = 0 AS is_equal
FROM copies
