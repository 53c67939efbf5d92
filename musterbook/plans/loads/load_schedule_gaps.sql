-- Find outages of each unit's daily load, and the weeks that closed meanwhile and need a backfill.
WITH gaps AS (
    SELECT *, lead(last_load_date) OVER (PARTITION BY unit_id ORDER BY last_load_date) AS next_load_date
    FROM (SELECT DISTINCT unit_id, loaded_at::DATE AS last_load_date FROM load_history)
), missed AS (
    SELECT *, last_load_date + unnest(range(1, next_load_date - last_load_date))::INT AS missed_date FROM gaps
), covered AS (
    SELECT *, date_trunc('week', missed_date)::DATE - unnest([0, 7, 14]) AS week_start FROM missed
)
SELECT unit_id, last_load_date, next_load_date, count(DISTINCT missed_date)::INT AS days_missed,
       coalesce(
           list_sort(list(DISTINCT week_start) FILTER (week_start < date_trunc('week', next_load_date)::DATE - 14)), []
       ) AS stale_weeks
FROM covered
GROUP BY ALL
