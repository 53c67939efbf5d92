-- Count how many of each week's responses first land in each open week, and how many too late.
WITH earliest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at) = 1
), dated AS (
    SELECT date_trunc('week', observed_at)::DATE AS week_start,
           CASE questionnaire_id WHEN 5 THEN 'paired' ELSE 'pandemic' END AS feed,
           landed_at::DATE - week_start AS days
    FROM earliest
    WHERE questionnaire_id IN (5, 11) AND observed_at IS NOT NULL
)
SELECT week_start, feed, count(*) AS responses,
       count(*) FILTER (days < 7) AS same_week, count(*) FILTER (days BETWEEN 7 AND 13) AS next_week,
       count(*) FILTER (days BETWEEN 14 AND 20) AS third_week, count(*) FILTER (days >= 21) AS too_late,
       1 - too_late / responses AS captured_share, (greatest(max(days), 0) // 7 + 1)::INT AS weeks_needed
FROM dated
GROUP BY week_start, feed
