-- Show each current leader's responses in the three open weeks, with a rank in the unit.
WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), done AS (
    SELECT date_trunc('week', observed_at)::DATE AS week_start, observer_id AS employee_id,
           count(*) FILTER (questionnaire_id = 5) AS paired, count(*) FILTER (questionnaire_id = 11) AS pandemic
    FROM latest
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT unit_id, employee_id, week_start, coalesce(paired + pandemic, 0) AS responses
    FROM leader_roster LEFT JOIN done USING (week_start, employee_id)
    WHERE employee_id IS NOT NULL AND week_start IN ('2024-03-18', '2024-03-11', '2024-03-04')
)
SELECT unit_id, employee_id,
       max(responses) FILTER (week_start = '2024-03-18') AS this_week,
       max(responses) FILTER (week_start = '2024-03-11') AS last_week,
       max(responses) FILTER (week_start = '2024-03-04') AS week_before_last,
       sum(responses)::BIGINT AS total,
       rank() OVER (PARTITION BY unit_id ORDER BY sum(responses) DESC) AS unit_rank
FROM listed
GROUP BY unit_id, employee_id
