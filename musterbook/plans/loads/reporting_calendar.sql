-- List the open weeks, with their labels and request dates, for every day on which a load ran.
WITH offsets AS (
    SELECT run_date, unnest([0, 1, 2]) AS week_offset,
           unnest(['ThisWeek', 'LastWeek', 'WeekBeforeLast']) AS week_name
    FROM (SELECT DISTINCT loaded_at::DATE AS run_date FROM load_history)
)
SELECT *, date_trunc('week', run_date)::DATE - 7 * week_offset AS week_start, week_start + 6 AS week_end,
       strftime(week_start, '%-m/%-d/%Y') || ' - ' || strftime(week_end, '%-m/%-d/%Y') AS period_label,
       strftime(week_start, '%Y-%m-%d') AS start_text, strftime(week_end, '%Y-%m-%d') AS end_text
FROM offsets
