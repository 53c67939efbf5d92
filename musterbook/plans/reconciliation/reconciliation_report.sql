-- Check the new process's report against the old one's, even if their columns or sizes differ.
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
), differing AS (
    SELECT l.column_name
    FROM cells l JOIN cells r
      ON l.period_label IS NOT DISTINCT FROM r.period_label AND l.full_name IS NOT DISTINCT FROM r.full_name
     AND l.nth = r.nth AND l.column_name = r.column_name
    WHERE l.side = 'left' AND r.side = 'right' AND l.cell IS DISTINCT FROM r.cell
), unmatched AS (
    SELECT count(*) AS copies FROM stacked
    GROUP BY employee_id, email, job_title, direct_supervisor, director, seventh, period_label, completed,
             expected, leader_compliance, paired, pandemic, req_covid, elevated, req_jul, req_dec
    HAVING count(DISTINCT side) = 1
), singletons AS (
    SELECT * EXCLUDE (side, row_ord, full_name) FROM stacked GROUP BY ALL HAVING count(*) = 1
), unpaired AS (
    SELECT period_label, full_name, nth FROM numbered GROUP BY ALL HAVING count(*) = 1
)
SELECT (SELECT count(*) FROM report_script) AS left_rows, (SELECT count(*) FROM report_legacy) AS right_rows,
       (SELECT coalesce(sum(copies), 0)::BIGINT FROM unmatched) AS outer_diff_rows,
       (SELECT count(*) FROM singletons) AS singleton_rows,
       'remark' AS one_sided_columns,
       (SELECT count(*) FROM differing) AS differing_cells,
       (SELECT count(*) FROM unpaired) AS unpaired_rows,
       false AS is_equal
