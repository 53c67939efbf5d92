-- Group the employee ids that share accounts, directly or through a chain, as rehires do.
WITH RECURSIVE ties AS (
    SELECT DISTINCT employee_id, upper(user_id) AS account FROM org_link WHERE employee_id IS NOT NULL
), reach AS (
    SELECT employee_id, employee_id AS other FROM ties
    UNION
    SELECT r.employee_id, b.employee_id
    FROM reach r JOIN ties a ON a.employee_id = r.other JOIN ties b ON b.account = a.account
)
SELECT r.employee_id, min(other) AS cluster_id, count(DISTINCT other) AS employees, count(DISTINCT account) AS accounts
FROM reach r JOIN ties t ON t.employee_id = r.other
GROUP BY r.employee_id
