-- Give control totals for every unit and week: roster rows beside the latest recorded load.
WITH seen AS (
    SELECT unit_id, week_start FROM leader_roster UNION SELECT unit_id, week_start FROM load_history
), grid AS (
    SELECT unit_id, unnest((SELECT list(DISTINCT week_start) FROM seen)) AS week_start
    FROM (SELECT DISTINCT unit_id FROM seen)
), exported AS (
    SELECT unit_id, week_start, count(*) AS raw_rows, count(employee_id) AS rows_with_id,
           count(DISTINCT employee_id) AS leaders
    FROM leader_roster
    GROUP BY ALL
), loaded AS (
    SELECT unit_id, week_start, count(*) AS loads, max(loaded_at) AS last_loaded_at,
           arg_max(record_count, loaded_at) AS last_count
    FROM load_history
    GROUP BY ALL
)
SELECT unit_id, week_start, coalesce(raw_rows, 0) AS raw_rows, coalesce(rows_with_id, 0) AS rows_with_id,
       coalesce(leaders, 0) AS leaders, coalesce(loads, 0) AS loads, last_loaded_at, last_count,
       coalesce(rows_with_id, 0) - last_count AS count_gap
FROM grid
LEFT JOIN exported USING (unit_id, week_start)
LEFT JOIN loaded USING (unit_id, week_start)
