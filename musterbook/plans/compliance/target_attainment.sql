-- Measure each leader's listed weeks against the earlier, current and pandemic requirements.
WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), done AS (
    SELECT date_trunc('week', observed_at)::DATE AS week_start, observer_id AS employee_id,
           count(*) FILTER (questionnaire_id = 5) AS paired, count(*) FILTER (questionnaire_id = 11) AS pandemic
    FROM latest
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT week_start, employee_id FROM leader_roster WHERE employee_id IS NOT NULL
), required AS (
    SELECT employee_id, max(if(isnan(req_jul), NULL, req_jul)) AS req_jul,
           max(if(isnan(req_dec), NULL, req_dec)) AS req_dec, max(if(isnan(req_covid), NULL, req_covid)) AS req_covid
    FROM org_link l JOIN leader_targets t ON upper(t.user_id) = upper(l.user_id)
    GROUP BY employee_id
), weeks AS (
    SELECT employee_id, coalesce(paired, 0) AS paired_done, coalesce(pandemic, 0) AS pandemic_done
    FROM listed LEFT JOIN done USING (week_start, employee_id)
)
SELECT employee_id, count(*) AS weeks_listed, req_jul, req_dec, req_covid,
       sum(paired_done)::BIGINT AS paired, sum(pandemic_done)::BIGINT AS pandemic,
       sum((paired_done >= req_jul)::INT)::BIGINT AS weeks_met_jul,
       sum((paired_done >= req_dec)::INT)::BIGINT AS weeks_met_dec,
       sum((pandemic_done >= req_covid)::INT)::BIGINT AS weeks_met_covid,
       CASE WHEN req_dec > 0 THEN sum(paired_done) / (req_dec * count(*)) END AS attainment
FROM weeks LEFT JOIN required USING (employee_id)
GROUP BY employee_id, req_jul, req_dec, req_covid
