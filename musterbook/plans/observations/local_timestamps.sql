-- Show each observation time in the reporting zone, and whether it falls in another week there.
WITH times AS (
    SELECT DISTINCT response_id, observed_at, timezone('America/Detroit', timezone('UTC', observed_at)) AS wall_clock
    FROM observations
    WHERE observed_at IS NOT NULL
)
SELECT response_id, observed_at, strftime(wall_clock, '%Y-%m-%d %H:%M:%S') AS local_text,
       strftime(wall_clock, '%Y-%m-%dT%H:%M:%S.%g')
           || printf('%+03d:00', date_diff('hour', observed_at, wall_clock)) AS local_iso,
       date_trunc('week', wall_clock)::DATE AS local_week_start,
       date_trunc('week', wall_clock) <> date_trunc('week', observed_at) AS week_differs
FROM times
