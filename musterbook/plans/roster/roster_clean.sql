-- Clean the roster into the staged roster table, and quarantine the rows that do not pass.
WITH recoded AS (
    SELECT *, CASE WHEN leader_compliance IN ('Indeterminate', '0%') THEN '0'
                   WHEN leader_compliance = '100%' THEN '1'
                   ELSE leader_compliance END AS verdict
    FROM leader_roster
    WHERE employee_id IS NOT NULL
)
SELECT unit_id, week_start, full_name, employee_id, email, job_title, direct_supervisor, director, seventh,
       strftime(week_start, '%-m/%-d/%Y') || ' - ' || strftime(week_start + 6, '%-m/%-d/%Y') AS period_label,
       try_cast(split_part(actual_weeks_compliant, '.', 1) AS BIGINT) AS completed,
       try_cast(split_part(expected_weeks_compliant, '.', 1) AS BIGINT) AS expected,
       try_cast(split_part(verdict, '.', 1) AS BIGINT) AS leader_compliance
FROM recoded
WHERE regexp_full_match(actual_weeks_compliant, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
  AND regexp_full_match(expected_weeks_compliant, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
  AND regexp_full_match(verdict, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
