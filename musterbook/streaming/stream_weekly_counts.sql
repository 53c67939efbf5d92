-- Keep paired and pandemic counts per observer and week up to date, however late rows land.
SELECT date_trunc('week', observed_at)::DATE AS week_start, observer_id,
       count(*) FILTER (questionnaire_id = 5) AS paired, count(*) FILTER (questionnaire_id = 11) AS pandemic,
       max(landed_at) AS last_landed_at
FROM observations
WHERE questionnaire_id IN (5, 11) AND observer_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
