-- List the rows that one report has and the other lacks, names aside.
WITH stacked AS (
    SELECT * REPLACE (
               if(isnan(req_covid), NULL, req_covid) AS req_covid, if(isnan(req_jul), NULL, req_jul) AS req_jul,
               if(isnan(req_dec), NULL, req_dec) AS req_dec
           )
    FROM (SELECT 'left' AS side, * FROM report_script UNION ALL BY NAME SELECT 'right' AS side, * FROM report_legacy)
)
SELECT side || '_only' AS side, * EXCLUDE (side, remark)
FROM stacked
QUALIFY count(DISTINCT stacked.side) OVER (
    PARTITION BY employee_id, email, job_title, direct_supervisor, director, seventh, period_label, completed,
                 expected, leader_compliance, paired, pandemic, req_covid, elevated, req_jul, req_dec
) = 1
