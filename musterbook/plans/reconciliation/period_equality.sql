-- Decide for each period whether both reports hold exactly the same rows, equally often.
WITH stacked AS (
    SELECT * REPLACE (
               if(isnan(req_covid), NULL, req_covid) AS req_covid, if(isnan(req_jul), NULL, req_jul) AS req_jul,
               if(isnan(req_dec), NULL, req_dec) AS req_dec
           )
    FROM (SELECT 'left' AS side, * FROM report_script UNION ALL BY NAME SELECT 'right' AS side, * FROM report_legacy)
), copies AS (
    SELECT period_label, count(*) FILTER (side = 'left') AS in_left, count(*) FILTER (side = 'right') AS in_right
    FROM stacked
    GROUP BY full_name, employee_id, email, job_title, direct_supervisor, director, seventh, period_label,
             completed, expected, leader_compliance, paired, pandemic, req_covid, elevated, req_jul, req_dec
)
SELECT period_label, sum(in_left)::BIGINT AS left_rows, sum(in_right)::BIGINT AS right_rows,
       sum(greatest(in_left - in_right, 0))::BIGINT AS left_surplus,
       sum(greatest(in_right - in_left, 0))::BIGINT AS right_surplus,
       bool_and(in_left = in_right) AS is_equal
FROM copies
GROUP BY period_label
