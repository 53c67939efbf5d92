-- Export the new report as CSV files in name order, missing names last, and read them back.
SELECT row_number() OVER (ORDER BY full_name NULLS LAST, row_ord) AS line_no,
       * REPLACE (
           if(isnan(req_covid), NULL, req_covid) AS req_covid, if(isnan(req_jul), NULL, req_jul) AS req_jul,
           if(isnan(req_dec), NULL, req_dec) AS req_dec
       )
FROM report_script
