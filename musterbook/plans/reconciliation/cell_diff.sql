-- Align both reports by period and name, and list each differing cell with both values.
WITH stacked AS (
    SELECT * REPLACE (
               if(isnan(req_covid), NULL, req_covid) AS req_covid, if(isnan(req_jul), NULL, req_jul) AS req_jul,
               if(isnan(req_dec), NULL, req_dec) AS req_dec
           )
    FROM (SELECT 'left' AS side, * FROM report_script UNION ALL BY NAME SELECT 'right' AS side, * FROM report_legacy)
), numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY side, period_label, full_name ORDER BY employee_id NULLS LAST, row_ord
           ) AS nth
    FROM stacked
), cells AS (
    SELECT side, row_ord, period_label, full_name, nth,
           unnest(['full_name', 'employee_id', 'email', 'job_title', 'direct_supervisor', 'director', 'seventh',
                   'period_label', 'completed', 'expected', 'leader_compliance', 'paired', 'pandemic',
                   'req_covid', 'elevated', 'req_jul', 'req_dec']) AS column_name,
           unnest([full_name, employee_id::VARCHAR, email, job_title, direct_supervisor, director, seventh,
                   period_label, completed::VARCHAR, expected::VARCHAR, leader_compliance::VARCHAR,
                   paired::VARCHAR, pandemic::VARCHAR, req_covid::VARCHAR, elevated, req_jul::VARCHAR,
                   req_dec::VARCHAR]) AS cell
    FROM numbered
)
SELECT l.row_ord AS left_row, l.column_name, r.row_ord AS right_row, l.period_label, l.full_name,
       l.cell AS left_value, r.cell AS right_value
FROM cells l JOIN cells r
  ON l.period_label IS NOT DISTINCT FROM r.period_label AND l.full_name IS NOT DISTINCT FROM r.full_name
 AND l.nth = r.nth AND l.column_name = r.column_name
WHERE l.side = 'left' AND r.side = 'right' AND l.cell IS DISTINCT FROM r.cell
