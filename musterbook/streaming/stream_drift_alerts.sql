-- Raise an alert whenever a unit's newly recorded roster count has drifted from its previous one.
WITH counts AS (
    SELECT unit_id, loaded_at, week_start, record_count,
           lag(record_count) OVER (PARTITION BY unit_id ORDER BY loaded_at, week_start DESC) AS previous_count
    FROM load_history
)
SELECT *, abs((previous_count - record_count) / nullif(previous_count, 0)) AS change_ratio
FROM counts
WHERE 10 * abs(previous_count - record_count) > abs(previous_count)
