-- Publish the new report over a file table that starts as the old one, and return the table.
SELECT * REPLACE (
           if(isnan(req_covid), NULL, req_covid) AS req_covid, if(isnan(req_jul), NULL, req_jul) AS req_jul,
           if(isnan(req_dec), NULL, req_dec) AS req_dec
       )
FROM (
    SELECT 'script' AS origin, * FROM report_script WHERE period_label IS NOT NULL
    UNION ALL
    SELECT 'legacy', * EXCLUDE (remark) FROM report_legacy ANTI JOIN report_script USING (period_label)
)
