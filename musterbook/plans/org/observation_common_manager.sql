-- Find the nearest manager that each observer shares with the worker they observed.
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
), owners AS (
    SELECT l.employee_id, min(p.user_key) AS user_key
    FROM org_link l JOIN people p ON p.user_key = upper(l.user_id)
    GROUP BY 1
), latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), visits AS (
    SELECT observer_id, worker_id, count(*) AS responses FROM latest
    WHERE observer_id IS NOT NULL AND worker_id IS NOT NULL
    GROUP BY ALL
), chains AS (
    SELECT employee_id, reached, steps FROM owners JOIN walk USING (user_key)
), meetings AS (
    SELECT observer_id, worker_id, o.reached AS manager_key, o.steps AS observer_steps, w.steps AS worker_steps
    FROM visits
    JOIN chains o ON o.employee_id = observer_id
    JOIN chains w ON w.employee_id = worker_id AND w.reached = o.reached
    QUALIFY row_number() OVER (PARTITION BY observer_id, worker_id ORDER BY o.steps) = 1
)
SELECT * FROM visits LEFT JOIN meetings USING (observer_id, worker_id)
