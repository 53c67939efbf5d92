-- Count each leader's responses once, and show how far repeated rows inflate the reported count.
WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), done AS (
    SELECT date_trunc('week', observed_at)::DATE AS week_start, observer_id AS employee_id,
           count(*) FILTER (questionnaire_id = 5) AS paired, count(*) FILTER (questionnaire_id = 11) AS pandemic
    FROM latest
    GROUP BY ALL
), landed AS (
    SELECT date_trunc('week', observed_at)::DATE AS week_start, observer_id AS employee_id, count(*) AS paired_rows
    FROM observations
    WHERE questionnaire_id = 5
    GROUP BY ALL
), extended AS (
    SELECT week_start, employee_id, count(*) AS paths
    FROM leader_roster
    LEFT JOIN org_link l USING (employee_id)
    LEFT JOIN leader_targets t ON upper(t.user_id) = upper(l.user_id)
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, employee_id, coalesce(paired, 0) AS paired, coalesce(pandemic, 0) AS pandemic,
       coalesce(paired_rows, 0) AS paired_rows, paths,
       paths * coalesce(paired_rows, 0) - coalesce(paired, 0) AS overcount
FROM extended
LEFT JOIN done USING (week_start, employee_id)
LEFT JOIN landed USING (week_start, employee_id)
