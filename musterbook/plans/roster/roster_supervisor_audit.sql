-- Check the supervisor named on each leader's latest roster against the org sheet.
WITH people AS (
    SELECT upper(user_id) AS user_key, upper(supervisor_id) AS supervisor_key, * FROM org_flat
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(user_id) ORDER BY row_ord) = 1
), claims AS (
    SELECT DISTINCT employee_id, direct_supervisor, week_start FROM leader_roster
    WHERE employee_id IS NOT NULL
    QUALIFY week_start = max(week_start) OVER (PARTITION BY employee_id)
), org_rows AS (
    SELECT l.employee_id, f.row_ord, f.supervisor_id
    FROM org_link l JOIN org_flat f ON upper(f.user_id) = upper(l.user_id)
    QUALIFY row_number() OVER (PARTITION BY l.employee_id ORDER BY f.row_ord) = 1
)
SELECT employee_id, direct_supervisor, week_start, p.full_name AS org_supervisor,
       CASE WHEN o.row_ord IS NULL THEN 'not_in_org'
            WHEN p.full_name IS NULL OR direct_supervisor IS NULL THEN 'no_supervisor'
            WHEN lower(p.full_name) = lower(direct_supervisor) THEN 'agree'
            ELSE 'differ' END AS status
FROM claims
LEFT JOIN org_rows o USING (employee_id)
LEFT JOIN people p ON p.user_key = upper(o.supervisor_id)
