-- Perform the runs of the given dates in order and return the published table.
WITH recoded AS (
    SELECT *, CASE WHEN leader_compliance IN ('Indeterminate', '0%') THEN '0'
                   WHEN leader_compliance = '100%' THEN '1'
                   ELSE leader_compliance END AS verdict
    FROM leader_roster
    WHERE employee_id IS NOT NULL
), extended AS (
    SELECT week_start, full_name, employee_id, email, job_title, direct_supervisor, director, seventh,
           strftime(week_start, '%-m/%-d/%Y') || ' - ' || strftime(week_start + 6, '%-m/%-d/%Y') AS period_label,
           try_cast(split_part(actual_weeks_compliant, '.', 1) AS BIGINT) AS completed,
           try_cast(split_part(expected_weeks_compliant, '.', 1) AS BIGINT) AS expected,
           try_cast(split_part(verdict, '.', 1) AS BIGINT) AS leader_compliance,
           if(isnan(req_covid), NULL, req_covid) AS req_covid, elevated,
           if(isnan(req_jul), NULL, req_jul) AS req_jul, if(isnan(req_dec), NULL, req_dec) AS req_dec
    FROM recoded
    LEFT JOIN org_link l USING (employee_id)
    LEFT JOIN leader_targets t ON upper(t.user_id) = upper(l.user_id)
    WHERE regexp_full_match(actual_weeks_compliant, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
      AND regexp_full_match(expected_weeks_compliant, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
      AND regexp_full_match(verdict, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
), lines AS (
    SELECT *, count(*) AS copies FROM extended GROUP BY ALL
), last_written AS (
    SELECT *, CASE WHEN week_start >= DATE '2024-03-04' THEN DATE '2024-03-20'
                   WHEN week_start >= DATE '2024-02-26' THEN DATE '2024-03-13'
                   ELSE DATE '2024-03-06' END AS run_date
    FROM lines
    WHERE week_start <= DATE '2024-03-18'
)
SELECT week_start, run_date, full_name, employee_id, email, job_title, direct_supervisor, director, seventh,
       period_label, completed, expected, leader_compliance,
       (SELECT count(*) FROM observations o
        WHERE questionnaire_id = 5 AND observer_id = r.employee_id
          AND date_trunc('week', observed_at)::DATE = r.week_start AND landed_at < r.run_date) * copies AS paired,
       (SELECT count(*) FROM observations o
        WHERE questionnaire_id = 11 AND observer_id = r.employee_id
          AND date_trunc('week', observed_at)::DATE = r.week_start AND landed_at < r.run_date) AS pandemic,
       req_covid, elevated, req_jul, req_dec
FROM last_written r
