-- Turn weekly snapshots into dated versions of each leader's title, supervisor and director.
WITH states AS (
    SELECT employee_id, week_start, job_title, direct_supervisor, director FROM leader_roster
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, week_start
        ORDER BY job_title NULLS LAST, direct_supervisor NULLS LAST, director NULLS LAST
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY week_start) - row_number() OVER (
               PARTITION BY employee_id, job_title, direct_supervisor, director ORDER BY week_start
           ) AS island
    FROM states
), versions AS (
    SELECT employee_id, job_title, direct_supervisor, director, island,
           min(week_start) AS valid_from, count(*) AS weeks_listed
    FROM islands
    GROUP BY ALL
)
SELECT employee_id, row_number() OVER in_time AS version_no, job_title, direct_supervisor, director,
       valid_from, lead(valid_from) OVER in_time AS valid_to, weeks_listed
FROM versions
WINDOW in_time AS (PARTITION BY employee_id ORDER BY valid_from)
