-- Compare the reports' columns by name and type, with their missing and distinct values.
WITH stacked AS (
    SELECT * REPLACE (
               if(isnan(req_covid), NULL, req_covid) AS req_covid, if(isnan(req_jul), NULL, req_jul) AS req_jul,
               if(isnan(req_dec), NULL, req_dec) AS req_dec
           )
    FROM (SELECT 'left' AS side, * FROM report_script UNION ALL BY NAME SELECT 'right' AS side, * FROM report_legacy)
), cells AS (
    SELECT side,
           unnest(['full_name', 'employee_id', 'email', 'job_title', 'direct_supervisor', 'director', 'seventh',
                   'period_label', 'completed', 'expected', 'leader_compliance', 'paired', 'pandemic',
                   'req_covid', 'elevated', 'req_jul', 'req_dec', 'remark']) AS column_name,
           unnest([full_name, employee_id::VARCHAR, email, job_title, direct_supervisor, director, seventh,
                   period_label, completed::VARCHAR, expected::VARCHAR, leader_compliance::VARCHAR,
                   paired::VARCHAR, pandemic::VARCHAR, req_covid::VARCHAR, elevated, req_jul::VARCHAR,
                   req_dec::VARCHAR, remark]) AS cell
    FROM stacked
), layout AS (
    SELECT column_name,
           replace(replace(lower(l.column_type), 'integer', 'int'), 'varchar', 'string') AS left_type,
           replace(replace(lower(r.column_type), 'integer', 'int'), 'varchar', 'string') AS right_type
    FROM (DESCRIBE report_script) l FULL JOIN (DESCRIBE report_legacy) r USING (column_name)
    WHERE column_name <> 'row_ord'
)
SELECT column_name,
       CASE WHEN right_type IS NULL THEN 'left_only' WHEN left_type IS NULL THEN 'right_only'
            WHEN left_type <> right_type THEN 'type_differs' ELSE 'same' END AS status,
       left_type, right_type,
       CASE WHEN left_type IS NOT NULL THEN count(*) FILTER (side = 'left' AND cell IS NULL) END AS left_missing,
       CASE WHEN right_type IS NOT NULL THEN count(*) FILTER (side = 'right' AND cell IS NULL) END AS right_missing,
       CASE WHEN left_type IS NOT NULL THEN count(DISTINCT cell) FILTER (side = 'left') END AS left_distinct,
       CASE WHEN right_type IS NOT NULL THEN count(DISTINCT cell) FILTER (side = 'right') END AS right_distinct
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY column_name, left_type, right_type
