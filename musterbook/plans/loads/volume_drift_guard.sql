-- Decide which units a run must block because an open week's roster size has drifted.
WITH grid AS (
    SELECT unit_id, unnest(['2024-03-04', '2024-03-11', '2024-03-18']::DATE[]) AS week_start
    FROM (SELECT unit_id FROM leader_roster UNION SELECT unit_id FROM load_history)
), counts AS (
    SELECT *,
           (SELECT count(*) FROM leader_roster r
            WHERE r.unit_id = g.unit_id AND r.week_start = g.week_start) AS current_count,
           (SELECT record_count FROM load_history h
            WHERE h.unit_id = g.unit_id ORDER BY loaded_at DESC, h.week_start LIMIT 1) AS previous_count
    FROM grid g
), judged AS (
    SELECT *, abs((previous_count - current_count) / nullif(previous_count, 0)) AS change_ratio,
           CASE WHEN previous_count IS NULL THEN 'no_baseline'
                WHEN 10 * abs(previous_count - current_count) > abs(previous_count) THEN 'breach'
                ELSE 'pass' END AS status
    FROM counts
)
SELECT *, bool_or(status = 'breach') OVER (PARTITION BY unit_id) AS unit_blocked FROM judged
