-- Stage both feeds' rows of the open weeks, in one folder per feed and week.
SELECT CASE questionnaire_id WHEN 5 THEN 'paired' ELSE 'pandemic' END AS feed,
       date_trunc('week', observed_at)::DATE AS week_start,
       * EXCLUDE (landed_at) REPLACE (if(isnan(duration_min), NULL, duration_min) AS duration_min)
FROM observations
WHERE questionnaire_id IN (5, 11) AND observed_at >= '2024-03-04' AND observed_at < '2024-03-25'
