-- Follow each week's rows from the raw roster and feeds to the report, for signing off a load.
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
), report AS (
    SELECT week_start,
           (SELECT count(*) FROM observations o
            WHERE questionnaire_id = 5 AND observer_id = r.employee_id
              AND date_trunc('week', observed_at)::DATE = r.week_start) * copies AS paired,
           (SELECT count(*) FROM observations o
            WHERE questionnaire_id = 11 AND observer_id = r.employee_id
              AND date_trunc('week', observed_at)::DATE = r.week_start) AS pandemic
    FROM lines r
), counted AS (
    SELECT week_start, 1 AS raw, (employee_id IS NOT NULL)::INT AS with_id FROM leader_roster
    UNION ALL BY NAME
    SELECT week_start, 1 AS clean FROM recoded
    WHERE regexp_full_match(actual_weeks_compliant, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
      AND regexp_full_match(expected_weeks_compliant, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
      AND regexp_full_match(verdict, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
    UNION ALL BY NAME
    SELECT week_start, 1 AS reported, paired, pandemic FROM report
    UNION ALL BY NAME
    SELECT date_trunc('week', observed_at)::DATE AS week_start, questionnaire_id FROM observations
    WHERE questionnaire_id IN (5, 11) AND observed_at IS NOT NULL
)
SELECT week_start, count(raw) AS raw_rows, count(*) FILTER (with_id = 1) AS rows_with_id, count(clean) AS clean_rows,
       count(reported) AS report_rows, coalesce(sum(paired), 0)::BIGINT AS paired_total,
       coalesce(sum(pandemic), 0)::BIGINT AS pandemic_total,
       count(*) FILTER (questionnaire_id = 5) AS paired_rows, count(*) FILTER (questionnaire_id = 11) AS pandemic_rows
FROM counted
GROUP BY week_start
