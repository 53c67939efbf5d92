-- Find the weeks in which a leader's verdict contradicts the responses on record.
WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), done AS (
    SELECT date_trunc('week', observed_at)::DATE AS week_start, observer_id AS employee_id,
           count(*) FILTER (questionnaire_id = 5) AS paired, count(*) FILTER (questionnaire_id = 11) AS pandemic
    FROM latest
    GROUP BY ALL
), judged AS (
    SELECT week_start, employee_id,
           CASE WHEN bool_or(leader_compliance = '100%') THEN '100%'
                WHEN bool_or(leader_compliance = '0%') THEN '0%' END AS verdict,
           max(expected_observations_per_week) AS quota, coalesce(max(paired + pandemic), 0) AS done
    FROM leader_roster LEFT JOIN done USING (week_start, employee_id)
    WHERE employee_id IS NOT NULL
    GROUP BY week_start, employee_id
)
SELECT *, CASE verdict WHEN '100%' THEN 'unsupported' ELSE 'uncredited' END AS finding
FROM judged
WHERE (verdict = '100%' AND done < quota) OR (verdict = '0%' AND done >= quota)
