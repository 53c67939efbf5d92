-- Show by period and column how often the reports agree on an employee whom each lists once.
WITH stacked AS (
    SELECT * REPLACE (
               if(isnan(req_covid), NULL, req_covid) AS req_covid, if(isnan(req_jul), NULL, req_jul) AS req_jul,
               if(isnan(req_dec), NULL, req_dec) AS req_dec
           )
    FROM (SELECT 'left' AS side, * FROM report_script UNION ALL BY NAME SELECT 'right' AS side, * FROM report_legacy)
), listed_once AS (
    SELECT * FROM stacked QUALIFY count(*) OVER (PARTITION BY side, period_label, employee_id) = 1
), cells AS (
    SELECT side, period_label, employee_id,
           unnest(['full_name', 'email', 'job_title', 'direct_supervisor', 'director', 'seventh', 'completed',
                   'expected', 'leader_compliance', 'paired', 'pandemic', 'req_covid', 'elevated', 'req_jul',
                   'req_dec']) AS column_name,
           unnest([full_name, email, job_title, direct_supervisor, director, seventh, completed::VARCHAR,
                   expected::VARCHAR, leader_compliance::VARCHAR, paired::VARCHAR, pandemic::VARCHAR,
                   req_covid::VARCHAR, elevated, req_jul::VARCHAR, req_dec::VARCHAR]) AS cell
    FROM listed_once
)
SELECT period_label, column_name, count(*) AS pairs, count(*) FILTER (l.cell IS DISTINCT FROM r.cell) AS differing,
       count(*) FILTER (
           l.cell IS DISTINCT FROM r.cell
           AND lower(trim(coalesce(l.cell, ''), ' ')) = lower(trim(coalesce(r.cell, ''), ' '))
       ) AS cosmetic,
       1 - differing / pairs AS match_rate
FROM cells l JOIN cells r USING (period_label, employee_id, column_name)
WHERE l.side = 'left' AND r.side = 'right'
GROUP BY period_label, column_name
