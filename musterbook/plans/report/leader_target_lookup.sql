-- Trace each leader through their accounts to their targets, and show where the trail breaks.
SELECT e.employee_id, upper(l.user_id) AS user_key,
       CASE WHEN l.employee_id IS NULL THEN 'no_link'
            WHEN t.user_id IS NULL THEN 'no_target'
            ELSE 'matched' END AS status,
       if(isnan(req_covid), NULL, req_covid) AS req_covid, elevated,
       if(isnan(req_jul), NULL, req_jul) AS req_jul, if(isnan(req_dec), NULL, req_dec) AS req_dec,
       count(*) AS paths
FROM (SELECT DISTINCT employee_id FROM leader_roster WHERE employee_id IS NOT NULL) e
LEFT JOIN org_link l ON l.employee_id = e.employee_id
LEFT JOIN leader_targets t ON upper(t.user_id) = upper(l.user_id)
GROUP BY ALL
